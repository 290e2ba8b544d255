"""A later extract, the unified index, treatment flows and the research release, against SQL and their own laws."""

import os
from collections import Counter

from pyspark.sql import functions as F
from carebridge.operators.registry import home_keys
from carebridge.plans import identity, research, treatment_flows
from carebridge.plans.patient_index import patient_master, patients_by_site
from carebridge.sources.store import tables
from tests.compare import assert_same


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_treatment_flows_match_sql_and_balance(spark, sf001):
    flows = treatment_flows.treatment_flow_statement(spark, sf001)
    assert assert_same(flows, treatment_flows.TREATMENT_FLOW_SQL, sf001) > 0
    for r in flows.collect():
        assert r.opening + r.started + r.returned - r.died - r.transferred_out - r.other_exit - r.lost == r.closing


def test_research_extract_hides_small_groups(spark, sf001):
    released = research.research_extract(spark, sf001)
    assert assert_same(released, research.RESEARCH_EXTRACT_SQL, sf001) > 0
    assert min(r["count"] for r in released.groupBy("location_uuid", *research.TRAITS).count().collect()) >= 5


def test_research_extract_of_single_patients_releases_all(spark, sf0001):
    released = research.research_extract(spark, sf0001, k=1)
    assert released.where(F.col("location_uuid").isNull()).count() == 0
    assert released.count() == patient_master(spark, sf0001).count()


def test_unified_index_counts_every_record_once(spark, sf0001, scratch):
    people = identity.unified_patient_index(spark, sf0001, target_root=scratch).collect()
    links = spark.read.parquet(os.path.join(scratch, "unified_patient_link")).collect()
    index = {(r.location_uuid, r.patientid): r for r in patient_master(spark, sf0001).collect()}
    assert Counter((r.location_uuid, r.patientid) for r in links) == Counter(index.keys())
    held = {}
    for r in links:
        held.setdefault((r.person_location_uuid, r.person_patientid), []).append(index[r.location_uuid, r.patientid])
    assert {(p.location_uuid, p.patientid) for p in people} == set(held) and len(people) == len(held)
    assert any(p.records > 1 for p in people)
    homes = {r.site: r.location_uuid for r in home_keys(tables(spark, sf0001)).collect()}
    cluster = {(homes.get(r.site), r.person_id): (r.cluster_site, r.cluster_person_id)
               for r in identity.patient_identity_clusters(spark, sf0001).collect()}
    for p in people:
        own = held[p.location_uuid, p.patientid]
        assert len({cluster.get((r.location_uuid, r.patientid), r.uuid) for r in own}) == 1
        assert (p.records, p.sites) == (len(own), len({r.location_uuid for r in own}))
        assert p.first_start == min(r.data_inicio_tarv for r in own) and p.dead == max(r.dead for r in own)
        assert p.active == (p.dead == 0 and any(r.activo_33_dia == "ACTIVO EM TARV" and r.programa_tarv is None for r in own))


def test_index_of_one_site(spark, sf0001):
    index = patient_master(spark, sf0001)
    for site in [r[0] for r in index.select("location_uuid").distinct().limit(2).collect()]:
        got = patients_by_site(spark, sf0001, site)
        assert _rows(got) == _rows(index.where(F.col("location_uuid") == site).select(*got.columns))
    assert patients_by_site(spark, sf0001, "unknown").count() == 0
