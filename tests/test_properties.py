"""Checks against brute-force versions, round trips and laws, over the sf0.001 and sf0.01 tables."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from carebridge.functions.text import repair_text
from carebridge.plans import analytics, identity, quality, signals
from carebridge.plans.patient_index import patient_master
from tests.compare import duck
from tests.conftest import data_root


def test_retention_series_equals_month_by_month(spark, sf0001):
    series = {(r.site, r.as_of): (r.cohort, r.active)
              for r in analytics.retention_series(spark, sf0001, "2021-06-01", "2021-09-01").collect()}
    expected = {}
    for month in (dt.date(2021, 6, 1), dt.date(2021, 7, 1), dt.date(2021, 8, 1), dt.date(2021, 9, 1)):
        start = signals.art_start_date(spark, sf0001, month)
        appt = signals.latest_appointment(spark, sf0001, month).where(F.col("status") == "ACTIVO EM TARV")
        counts = (start.join(appt, ["site", "patient_id"], "left")
                  .groupBy("site").agg(F.count(F.lit(1)).alias("c"), F.count("status").alias("a")).collect())
        for r in counts:
            expected[(r.site, month)] = (r.c, r.a)
    assert series == expected


def test_patient_index_diff_brute_force(spark, sf0001):
    old = {(r.location_uuid, r.patientid): r.asDict() for r in patient_master(spark, sf0001, "2022-03-01").collect()}
    new = {(r.location_uuid, r.patientid): r.asDict() for r in patient_master(spark, sf0001, "2022-04-01").collect()}
    expected = {}
    for k in old.keys() | new.keys():
        if k not in old:
            expected[k] = ("added", [])
        elif k not in new:
            expected[k] = ("removed", [])
        else:
            diff = sorted(c for c in new[k] if old[k][c] != new[k][c])
            if diff:
                expected[k] = ("changed", diff)
    got = {(r.location_uuid, r.patientid): (r.change, list(r.changed_columns))
           for r in analytics.patient_index_diff(spark, sf0001).collect()}
    assert got == expected


def test_identity_clusters_equal_union_find(spark, sf001):
    links = []
    for r in identity.cross_site_duplicates(spark, sf001).collect():
        links.append(((r.site_a, r.person_id_a), (r.site_b, r.person_id_b)))
    _, ids = duck("""
        SELECT DISTINCT i.site, i.patient_id, replace(trim(i.identifier), '-', '/') AS nid FROM patient_identifier i
        WHERE i.voided = 0 AND i.identifier_type = 2 AND replace(trim(i.identifier), '-', '/') <> ''
          AND EXISTS (SELECT 1 FROM person p WHERE p.site = i.site AND p.person_id = i.patient_id AND p.voided = 0)""",
                  sf001)
    by_id = defaultdict(list)
    for site, pid, nid in ids:
        by_id[nid].append((site, pid))
    for members in by_id.values():
        links += [(members[0], m) for m in members[1:]]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    expected = {}
    for members in comps.values():
        if len(members) > 1:
            root = min(members)
            for m in members:
                expected[m] = (root, len(members))
    got = {(r.site, r.person_id): ((r.cluster_site, r.cluster_person_id), r.size)
           for r in identity.patient_identity_clusters(spark, sf001).collect()}
    assert got == expected


def test_approx_monthly_patients_within_bound(spark, sf001):
    got = {(r.site, r.month): r.approx_patients for r in quality.approx_monthly_patients(spark, sf001).collect()}
    _, exact = duck("""SELECT site, CAST(date_trunc('month', encounter_datetime) AS DATE), count(DISTINCT patient_id)
                       FROM encounter WHERE voided = 0 GROUP BY ALL""", sf001)
    assert set(got) == {(s, m) for s, m, _ in exact}
    for s, m, n in exact:
        assert abs(got[(s, m)] - n) <= -(-0.05 * n // 1)


def test_chart_review_sample(spark, sf001):
    a = analytics.chart_review_sample(spark, sf001, per_site=5, seed=1).collect()
    b = analytics.chart_review_sample(spark, sf001, per_site=5, seed=1).collect()
    c = analytics.chart_review_sample(spark, sf001, per_site=5, seed=2).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    sizes = {r.location_uuid: r["count"] for r in patient_master(spark, sf001).groupBy("location_uuid").count().collect()}
    per = defaultdict(int)
    for r in a:
        per[r.location_uuid] += 1
    assert per == {k: min(5, n) for k, n in sizes.items()}


def test_repair_round_trip_on_documents(spark):
    import os
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    # Keep texts that fit Latin-1 and contain accented letters; mis-decode them the way a Latin-1 reader would.
    fits = docs.where(~F.col("text").rlike(r"[^\x00-\xff]") & F.col("text").rlike(r"[\x80-\xff]")).select("text")
    broken = fits.select("text", F.decode(F.encode("text", "UTF-8"), "ISO-8859-1").alias("broken"))
    out = broken.select("text", repair_text(F.col("broken")).alias("fixed"), repair_text(F.col("text")).alias("same"))
    rows = out.collect()
    assert rows and all(r.fixed == r.text and r.same == r.text for r in rows)


def test_busiest_patients_finds_test_patient(spark, sf001):
    got = {(r.site, r.patient_id) for r in quality.busiest_patients(spark, sf001).collect()}
    assert ("cs_alto_varela", 1) in got


def test_declared_schemas_match_files(spark, sf0001):
    import os

    from carebridge.schemas import SOURCE_TABLES
    from carebridge.sources.ingest import check_schema
    for name in SOURCE_TABLES:
        check_schema(spark, os.path.join(sf0001, f"{name}.parquet"), name)
