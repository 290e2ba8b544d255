"""Raw extract ingest: counts add up, repeats are collapsed, conflicting versions are quarantined, reloads are
stable, and a file with other columns is refused."""

import os

import pytest
from pyspark.sql import functions as F

from carebridge.schemas import SOURCE_SCHEMAS
from carebridge.sources.ingest import SchemaMismatch, check_schema, classify, ingest
from tests.conftest import data_root


def test_ingest_laws(spark, scratch):
    odd = os.path.join(data_root(), "odd")
    stats = ingest(spark, odd, scratch).collect()
    assert stats
    for r in stats:
        assert r.rows_stored + r.rows_rejected + r.rows_repeated == r.rows_read
    stored = spark.read.schema(SOURCE_SCHEMAS["obs"]).parquet(os.path.join(scratch, "raw", "obs"))
    assert stored.count() == stored.distinct().count()
    assert stored.groupBy("site", "obs_id").count().where(F.col("count") > 1).count() == 0
    again = ingest(spark, odd, scratch).collect()
    assert sorted(again) == sorted(stats)


def test_schema_mismatch_is_refused(spark, scratch):
    path = os.path.join(scratch, "encounter.parquet")
    spark.range(3).withColumnRenamed("id", "encounter_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, "encounter")


def test_rows_without_a_key_are_not_dealt_by_it(spark):
    rows = [("a", k % 50 or None, f"v{k}") for k in range(300)] + [(None, 1, "x")] * 3 + [("b", None, "y")] * 2
    found = classify(spark.createDataFrame(rows, "site string, id int, value string"), "id")
    counts = {(r.reason, r.site): (r.n, r.copies) for r in found.groupBy("reason", "site").agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies")).collect()}
    assert counts == {("conflicting versions", "a"): (294, 294), ("missing key", "a"): (6, 6),
                      ("missing key", None): (1, 3), ("missing key", "b"): (1, 2)}
