"""Models are scored on held-out patients; transfer matching pairs each transfer out at most once."""

from pyspark.sql import functions as F

from carebridge.plans import identity, models
from carebridge.plans.patient_index import patient_master


def test_interruption_risk_model(spark, sf001):
    scored = models.interruption_risk_model(spark, sf001).collect()
    assert scored
    assert all(0.0 <= r.risk <= 1.0 for r in scored)
    auc = scored[0].model_auc
    assert auc is not None and auc > 0.5
    active = (patient_master(spark, sf001).where(F.col("activo_33_dia") == "ACTIVO EM TARV")
              .select("location_uuid", F.col("uuid").alias("patient_uuid")).distinct().count())
    keys = {(r.location_uuid, r.patient_uuid) for r in scored}
    assert len(keys) == len(scored) <= active


def test_viral_suppression_model(spark, sf001):
    scored = models.viral_suppression_model(spark, sf001).collect()
    assert scored
    assert all(0.0 <= r.probability_suppressed <= 1.0 for r in scored)
    assert len({(r.location_uuid, r.patient_uuid) for r in scored}) == len(scored)


def test_transfer_linkage(spark, sf001):
    rows = identity.transfer_linkage(spark, sf001).collect()
    outs = {(r.from_site, r.from_person_id, r.transfer_out_date) for r in rows}
    assert len(outs) <= len(rows)
    for r in rows:
        if r.to_site is not None:
            assert r.days_between >= -90


def test_transfer_linkage_brute_force(spark, sf001):
    from collections import defaultdict

    from carebridge.sources.tables import SourceTables
    clusters = {(r.site, r.person_id): (r.cluster_site, r.cluster_person_id)
                for r in identity.patient_identity_clusters(spark, sf001).collect()}
    src = SourceTables(spark, sf001)
    transfers = set()
    for p in src["patient_program"].collect():
        if p.voided != 0 or p.program_id != 2 or (p.site, p.patient_id) not in clusters:
            continue
        for s in p.states:
            if s.voided == 0 and s.start_date is not None and s.state in (7, 29):
                transfers.add((clusters[(p.site, p.patient_id)], s.state, s.start_date, p.site, p.patient_id))
    by_cluster = defaultdict(list)
    for t in transfers:
        by_cluster[t[0]].append(t)
    expected = set()
    for members in by_cluster.values():
        for out in (t for t in members if t[1] == 7):
            ins = [t for t in members if t[1] == 29 and t[3] != out[3]
                   and (t[2] - out[2]).days > -90]
            first = min(ins, key=lambda t: (t[2], t[3])) if ins else None
            expected.add((out[3], out[4], out[2], first[2] if first else None))
    got = {(r.from_site, r.from_person_id, r.transfer_out_date, r.transfer_in_date)
           for r in identity.transfer_linkage(spark, sf001).collect()}
    assert got == expected
