"""Keyed parquet tables maintained from micro-batches (last-version-wins upserts).

Each micro-batch touches only the partitions its keys fall in; every write is idempotent for a given batch
content, so a batch replayed after a failure or restart changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carebridge.session import stored
from carebridge.sources import central


def _touched(batch: DataFrame, partition_cols: list[str]) -> DataFrame:
    # The set of partitions touched by one batch is bounded by the partition layout (sites x buckets).
    return F.broadcast(batch.select(*partition_cols).distinct())


def upsert_latest(batch: DataFrame, path: str, key: list[str], order_col: str,
                  partition_cols: list[str]) -> None:
    """Replace each key's row by the batch's latest version of it (by ``order_col``). Only the
    partitions the batch touches are rewritten. Removals are versions like any other, which readers filter out: so a
    partition that loses its last live row is still rewritten, and an older version that comes late can't revive a key."""
    spark = batch.sparkSession
    versions = batch.withColumn("_new", F.lit(True))
    if central.exists(spark, path):
        current = central.read_table(spark, path, batch.schema).join(
            _touched(batch, partition_cols), partition_cols, "left_semi")
        versions = versions.unionByName(current.select(*batch.columns).withColumn("_new", F.lit(False)))
    # An older version arriving late never replaces a newer one; of equally old ones the batch's counts.
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc(), F.col("_new").desc())
    merged = versions.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_new")
    # The files being replaced are read to the end before they are overwritten.
    staged = stored(merged, "merged")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
