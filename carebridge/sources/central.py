"""The central store: fact and index tables held by site (``location_uuid``), plus audit logs.

Refreshing a site replaces exactly its rows, in one step for all sites of a load (see ``snapshots``). Sites absent from an
extract (or with an empty extract) keep their rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from carebridge.sources import snapshots

SITE_COLUMN = "location_uuid"

LOG_SCHEMA = StructType([
    StructField("process_date", TimestampNTZType()),
    StructField("process_type", StringType()),
    StructField("record_count", LongType()),
    StructField("process_status", StringType()),
    StructField("error_message", StringType()),
    StructField("table_name", StringType()),
    StructField("location_uuid", StringType()),
])
TRANSFER_LOG_SCHEMA = StructType(LOG_SCHEMA.fields + [StructField("elapsed_time", DoubleType())])


def table_path(root: str, table: str) -> str:
    return os.path.join(root, table)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a load of the table was ever finished."""
    return snapshots.latest(spark, path) is not None


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of a central table, or of a plain folder of files."""
    snapshot = snapshots.latest(spark, path)
    if snapshot is not None:
        return snapshots.read(spark, path, snapshot)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_sites(df: DataFrame, path: str, site_column: str = SITE_COLUMN, sort_by: tuple[str | Column, ...] = (),
                  emptied: Iterable[str] = ()) -> None:
    """Replace the rows of the sites that ``df`` holds; the sites in ``emptied`` lose theirs."""
    snapshots.replace_sites(df, path, site_column, sort_by, emptied)


def staged_by_site(spark: SparkSession, df: DataFrame, progress: str) -> tuple[DataFrame, str | None]:
    """``df``, written below the folder ``progress``, or the extract that a stopped load left complete there.

    Also returns the folder to delete afterwards, if this call wrote one."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(progress, "extract-*", "_SUCCESS"))
    complete = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if complete:
        return spark.read.schema(df.schema).parquet(complete[0].getPath().getParent().toString()), None
    path = os.path.join(progress, f"extract-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def replace_unfinished_sites(spark: SparkSession, df: DataFrame, path: str, progress: str,
                             sort_by: tuple[str | Column, ...] = ()) -> None:
    """Like ``replace_sites``, and marks the sites below ``progress``. Marked sites are left as they are.

    All other sites are written by one job and change together, so a stopped load has finished all of them or none."""
    jvm = spark.sparkContext._jvm
    sites = {row[0] for row in df.select(SITE_COLUMN).distinct().collect()}  # at most one row per site
    marks = {site: jvm.org.apache.hadoop.fs.Path(os.path.join(progress, "finished", site)) for site in sorted(sites)}
    fs = jvm.org.apache.hadoop.fs.Path(progress).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    left = [site for site, mark in marks.items() if not fs.exists(mark)]
    if left or not table_exists(spark, path):
        replace_sites(df.where(F.col(SITE_COLUMN).isin(left)) if len(left) < len(marks) else df, path, sort_by=sort_by)
    for site in left:
        fs.create(marks[site]).close()


def append_log(spark: SparkSession, rows: DataFrame, path: str, with_elapsed: bool) -> None:
    schema = TRANSFER_LOG_SCHEMA if with_elapsed else LOG_SCHEMA
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1) \
        .write.mode("append").parquet(path)


def log_rows(counts: DataFrame, *, run_time: dt.datetime, process_type: str, status: str, table_name: str,
             message: str | None = None, elapsed: float | None = None) -> DataFrame:
    """Audit rows for per-site counts (columns location_uuid, record_count)."""
    return counts.select(
        F.lit(run_time).cast("timestamp_ntz").alias("process_date"), F.lit(process_type).alias("process_type"),
        F.col("record_count").cast("long"), F.lit(status).alias("process_status"),
        F.lit(message).cast("string").alias("error_message"), F.lit(table_name).alias("table_name"),
        F.col(SITE_COLUMN).cast("string"), F.lit(elapsed).cast("double").alias("elapsed_time"))
