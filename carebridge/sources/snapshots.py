"""Tables that change in one step.

A load writes its rows to a folder of its own, ``load=<id>``, and touches no older file. Then one small file below
``_snapshots`` names the folders that make up the table from now on, each site's own or one for the whole table. Readers
follow the newest complete file of that kind, so a load that stops anywhere leaves the table as it was, and readers that
started earlier go on with the files they know. Sites that a load doesn't replace keep their files.

Files of older snapshots are left in place; ``unused_loads`` lists those that no recent snapshot needs, for whoever cleans
up the store. Rows that had to be erased are gone for good only once their folders are.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PUBLISHING = threading.Lock()


def _path(spark: SparkSession, *parts: str):
    """A path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _snapshot_numbers(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all snapshots, newest first."""
    folder, fs = _path(spark, table, "_snapshots")
    if not fs.exists(folder):
        return []
    return sorted((int(file.getPath().getName()) for file in fs.listStatus(folder)), reverse=True)


def _snapshot(spark: SparkSession, table: str, number: int) -> dict | None:
    """What a snapshot says, or None if its writer was stopped."""
    path, fs = _path(spark, table, "_snapshots", f"{number:010d}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def latest(spark: SparkSession, table: str) -> dict | None:
    """The newest complete snapshot: its ``schema`` and the ``folders`` by site, or None for a folder without any."""
    found = (_snapshot(spark, table, number) for number in _snapshot_numbers(spark, table))
    return next((snapshot for snapshot in found if snapshot is not None), None)


def read(spark: SparkSession, table: str, snapshot: dict) -> DataFrame:
    """The rows of a snapshot."""
    schema = StructType.fromJson(snapshot["schema"])
    folders = [f"{table}/{folder}" for folder in snapshot["folders"].values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)


def _write(df: DataFrame, table: str, site_column: str | None, order: tuple[str | Column, ...]) -> dict[str, str]:
    """Write rows to a new folder, sorted, with a Bloom filter on the first column of the order."""
    load = f"load={uuid.uuid4().hex}x"
    if site_column:
        # Small sites' rows stay together; a site with a third of all rows is written by many tasks.
        df = df.hint("rebalance", site_column)
    if order:
        df = df.sortWithinPartitions(*([site_column] if site_column else []), *order)
    writer = df.write
    if order:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{order[0]}", "true")
                  .option("parquet.bloom.filter.adaptive.enabled", "true"))
    if site_column:
        writer = writer.partitionBy(site_column)
    writer.parquet(f"{table}/{load}")
    if not site_column:
        return {"": load}
    folder, fs = _path(df.sparkSession, table, load)
    sites = (file.getPath().getName() for file in fs.listStatus(folder) if file.isDirectory())
    return {site: f"{load}/{site}" for site in sites if "=" in site}


def _publish(spark: SparkSession, table: str, schema: StructType, new: dict[str, str], emptied: Iterable[str] | None) -> None:
    """Name the table's folders: the new ones, and the current ones of all other sites unless ``emptied`` is None."""
    with _PUBLISHING:
        while True:
            kept = {} if emptied is None else (latest(spark, table) or {"folders": {}})["folders"]
            folders = {site: folder for site, folder in kept.items() if site not in set(emptied or ())} | new
            number = next(iter(_snapshot_numbers(spark, table)), 0) + 1
            path, fs = _path(spark, table, "_snapshots", f"{number:010d}")
            try:
                stream = fs.create(path, False)  # fails if another writer took the number
            except Py4JJavaError:
                if fs.exists(path):
                    continue
                raise
            stream.write(json.dumps({"schema": schema.jsonValue(), "folders": folders}).encode())
            stream.close()
            return


def replace_sites(df: DataFrame, table: str, site_column: str, order: tuple[str | Column, ...] = (),
                  emptied: Iterable[str] = ()) -> None:
    """The sites in ``df`` get its rows, the ``emptied`` ones lose theirs, and all others stay as they are."""
    spark = df.sparkSession
    new = _write(df, table, site_column, order)
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    if new or emptied or latest(spark, table) is None:
        _publish(spark, table, df.schema, new, [f"{site_column}={escape(site)}" for site in emptied])


def replace_table(df: DataFrame, table: str, order: tuple[str | Column, ...] = ()) -> None:
    """All rows of the table are replaced. ``df`` may be computed from the table itself."""
    _publish(df.sparkSession, table, df.schema, _write(df, table, None, order), None)


def unused_loads(spark: SparkSession, table: str, keep: int = 2) -> list[str]:
    """Folders of loads that none of the newest ``keep`` complete snapshots needs. A running load's folder is one of them."""
    complete = [s for s in (_snapshot(spark, table, n) for n in _snapshot_numbers(spark, table)) if s is not None][:keep]
    needed = {folder.split("/")[0] for snapshot in complete for folder in snapshot["folders"].values()}
    folder, fs = _path(spark, table)
    loads = (file.getPath().getName() for file in fs.listStatus(folder))
    return sorted(f"{table}/{load}" for load in loads if load.startswith("load=") and load not in needed)
