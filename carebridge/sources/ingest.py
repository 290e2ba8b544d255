"""Ingest of raw site extracts into a site-partitioned store with declared schemas.

Each table is shuffled once, on (site, key), apart from rows that lack either: exact repeats are collapsed and conflicting versions of a key are
found within that one partitioning, valid rows are written partitioned by site and invalid rows go to a
quarantine table with a reason.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebridge.schemas import SOURCE_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES
from carebridge.session import stored
from carebridge.sources.tables import SourceTables


class SchemaMismatch(ValueError):
    """A raw file's columns differ from the declared schema."""


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless every file of the table has the declared columns. Only the files' footers are read."""
    # Compared by name, since a site-partitioned folder lists its partition column last.
    want = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMAS[name].fields}

    def check(file: str) -> None:
        reader = spark.read if file == path else spark.read.option("basePath", path)
        got = {f.name: f.dataType.simpleString() for f in reader.parquet(file).schema.fields}
        if got != want:
            raise SchemaMismatch(f"{name}: columns {got} of {file} differ from the declared {want}")

    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, [path] if len(files) < 2 else files))


def classify(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows with ``copies`` (how often each was read) and ``reason`` (NULL when valid)."""
    cols, missing = df.columns, F.col("site").isNull() | F.col(key).isNull()
    copies = F.count(F.lit(1)).alias("copies")
    distinct = df.where(~missing).repartition("site", key).groupBy(*cols).agg(copies)
    versions = F.count(F.lit(1)).over(Window.partitionBy("site", key))
    keyed = distinct.withColumn("reason", F.when(versions > 1, "conflicting versions"))
    # Rows without a key are dealt by all their columns, however many there are.
    return keyed.unionByName(df.where(missing).groupBy(*cols).agg(copies).withColumn("reason", F.lit("missing key")))


def ingest_table(spark: SparkSession, src: SourceTables, name: str, target_root: str) -> DataFrame:
    """Ingest one table; returns its per-site statistics."""
    check_schema(spark, src.path(name), name)
    key = SOURCE_KEYS[name]
    rows = stored(classify(src[name], key), f"classified-{name}")
    data_cols = list(SOURCE_SCHEMAS[name].names)
    (rows.where(F.col("reason").isNull()).select(*data_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("site").parquet(os.path.join(target_root, "raw", name)))
    (rows.where(F.col("reason").isNotNull()).select(*data_cols, "reason", "copies")
     .write.mode("overwrite").parquet(os.path.join(target_root, "quarantine", name)))
    stats = rows.groupBy("site").agg(
        F.sum("copies").cast("long").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("long").alias("rows_rejected"))
    stats = stats.select(
        F.lit(name).alias("table_name"), "site", "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("rows_repeated"), "rows_rejected",
        (F.col("distinct_rows") - F.col("rows_rejected")).alias("rows_stored"))
    path = os.path.join(target_root, "_ingest_stats", name)
    stats.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest(spark: SparkSession, source_root: str, target_root: str, names=SOURCE_TABLES) -> DataFrame:
    """Ingest every raw table; returns one statistics row per table and site."""
    src = SourceTables(spark, source_root)
    out = None
    for name in names:
        stats = ingest_table(spark, src, name, target_root)
        out = stats if out is None else out.unionByName(stats)
    return out
