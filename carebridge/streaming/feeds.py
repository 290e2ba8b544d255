"""Streaming jobs: the pickup feed, the observation mirror and the daily site activity.

Inputs are streaming DataFrames (any source: files landing in a folder, a message bus); person and the lookups
are static. Progress is checkpointed, and every sink write is keyed and idempotent, so a restarted query
neither loses nor duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.operators.common import persons
from carebridge.operators.registry import home_keys
from carebridge.sources import central
from carebridge.sources.tables import SourceTables
from carebridge.streaming.keyed_table import upsert_latest

OBS_ID_RANGE = 1_000_000


def pickup_rows(encounters: DataFrame, observations: DataFrame, src: SourceTables,
                book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Pickup fact rows from (possibly streaming) encounters and observations.

    Repeated rows are dropped per key (the first copy of an observation uuid or an encounter wins, so a later
    row for a known uuid changes nothing), and observations and encounters are joined without a watermark: an
    observation arriving before its encounter, or years late, waits in the join state until its partner
    arrives. Both steps keep keyed state, so no batch re-reads earlier data."""
    home = home_keys(src, book)
    enc = (encounters.where((F.col("voided") == 0) & (F.col("encounter_type") == book.pickup_type))
           .select("site", "encounter_id", "patient_id", "encounter_datetime", "location_id")
           .dropDuplicates(["site", "encounter_id"])
           .join(home, ["site", "location_id"]))
    obs = (observations.where((F.col("voided") == 0) & (F.col("concept_id") == book.next_pickup_concept))
           .select("site", "encounter_id", "uuid", "value_datetime")
           .dropDuplicates(["site", "uuid"]))
    people = persons(src, live=True, columns=(F.col("uuid").alias("patient_uuid"),))
    joined = obs.join(enc, ["site", "encounter_id"]).join(people, ["site", "patient_id"])
    return joined.select(F.to_date("encounter_datetime").alias("pickup_date"),
                         F.to_date("value_datetime").alias("next_scheduled"),
                         "uuid", "patient_uuid", "location_uuid")


def _start(writer, spark, available_now: bool, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its number of state partitions (fixed by its first run)."""
    writer = writer.trigger(availableNow=True) if available_now else writer
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_pickup_feed(encounters: DataFrame, observations: DataFrame, src: SourceTables, table_path: str,
                      checkpoint: str, book: Codebook = DEFAULT_CODEBOOK, available_now: bool = True,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Keep the central pickup table current. The parquet file sink commits each micro-batch exactly once (its
    log in the table folder), so a restarted query neither loses nor duplicates rows."""
    rows = pickup_rows(encounters, observations, src, book)
    writer = (rows.writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).partitionBy("location_uuid").outputMode("append"))
    return _start(writer, rows.sparkSession, available_now, state_partitions)


def start_obs_mirror(observations: DataFrame, table_path: str, checkpoint: str, id_range: int = OBS_ID_RANGE,
                     available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Maintain the current live version of every observation keyed by (site, obs_id).

    A later version (by date_created) replaces the earlier one and a voided version removes the key. The table is
    partitioned by site and a range of ids; ids grow as observations are created, so a batch of new rows
    rewrites only the newest ranges, and a correction rewrites only the range of the corrected id.
    """
    cols = [c for c in observations.columns]
    keyed = observations.withColumn("bucket", F.floor(F.col("obs_id") / F.lit(id_range)).cast("long"))

    def merge(batch: DataFrame, _id: int) -> None:
        upsert_latest(batch.select(*cols, "bucket"), table_path, ["site", "obs_id"], "date_created",
                      ["site", "bucket"])

    writer = keyed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, keyed.sparkSession, available_now, state_partitions)


def live_observations(spark, table_path: str) -> DataFrame:
    """The mirror's current rows: every observation whose last version isn't voided."""
    return central.read_table(spark, table_path).where(F.col("voided") == 0)


def start_site_activity(encounters: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Daily live-encounter and patient counts per site, updated as encounters stream in.

    Each batch inserts its new (site, encounter_id) keys into a key table partitioned by month of the
    encounter (repeats are no-ops: an exact repeat falls in the same month), then recounts every
    (site, day) of the batch and replaces those rows of the daily table, so a batch that is replayed after a stop between the
    two writes still brings its days up to date. A batch reads only the
    months it touches, so its cost does not grow with the whole history.
    """
    keys_path = os.path.join(root, "encounter_keys")
    daily_path = os.path.join(root, "daily")

    def merge(batch: DataFrame, _id: int) -> None:
        spark = batch.sparkSession
        live = (batch.where(F.col("voided") == 0)
                .select("site", "encounter_id", "patient_id", F.to_date("encounter_datetime").alias("day"))
                .withColumn("month", F.trunc("day", "month"))
                .dropDuplicates(["site", "encounter_id"]))
        days = live.select("site", "month", "day").distinct()
        touched_months = F.broadcast(live.select("site", "month").distinct())
        if central.exists(spark, keys_path):
            seen = central.read_table(spark, keys_path, live.schema).join(
                touched_months, ["site", "month"], "left_semi")
            live = live.join(seen.select("site", "encounter_id"), ["site", "encounter_id"], "left_anti")
        # A month's keys go to four tasks at most, or each task would write a file for every month.
        (live.repartition("month", F.pmod("encounter_id", F.lit(4)))
         .write.mode("append").partitionBy("month").parquet(keys_path))
        counts = (central.read_table(spark, keys_path, live.schema).join(days, ["site", "month", "day"], "left_semi")
                  .groupBy("site", "day").agg(F.count(F.lit(1)).alias("encounters"),
                                              F.count_distinct("patient_id").alias("patients")))
        # A recount is always right, so it replaces the old row: all rows have the same version.
        upsert_latest(counts.withColumn("v", F.lit(0)), daily_path, ["site", "day"], "v", ["site"])

    writer = encounters.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, encounters.sparkSession, available_now, state_partitions)
