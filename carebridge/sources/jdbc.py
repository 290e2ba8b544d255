"""Reading the raw tables straight from the clinic databases over JDBC.

Each site's table is read in parallel slices of its integer key, tagged with the site name, and the sites are
stacked by column name. A site that cannot be reached is reported instead of failing the whole read, so the
unreachable sites can be logged and the others landed as files (the jobs then read the files).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebridge.schemas import SOURCE_KEYS, SOURCE_SCHEMAS


@dataclass(frozen=True)
class SiteConnection:
    url: str
    properties: Mapping[str, str]


def read_site_table(spark: SparkSession, site: str, conn: SiteConnection, table: str,
                    slices: int = 8) -> DataFrame:
    """One site's table with the declared columns, read in ``slices`` parallel ranges of its key."""
    schema = SOURCE_SCHEMAS[table]
    columns = [f.name for f in schema.fields if f.name != "site"]
    key = SOURCE_KEYS[table]
    query = f"(SELECT {', '.join(columns)} FROM {table}) t"
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", query)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    if key != "property" and slices > 1:
        bounds = (spark.read.format("jdbc").option("url", conn.url)
                  .option("dbtable", f"(SELECT MIN({key}) lo, MAX({key}) hi FROM {table}) b")
                  .options(**conn.properties).load().first())
        if bounds is not None and bounds[0] is not None:
            reader = (reader.option("partitionColumn", key).option("lowerBound", str(bounds[0]))
                      .option("upperBound", str(bounds[1])).option("numPartitions", str(slices)))
    df = reader.load().withColumn("site", F.lit(site))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_sites(spark: SparkSession, connections: Mapping[str, SiteConnection], table: str,
               slices: int = 8) -> tuple[DataFrame | None, dict[str, str]]:
    """The table stacked over all reachable sites, and the error message of each unreachable site."""
    frames, failed = [], {}
    for site, conn in sorted(connections.items()):
        try:
            frames.append(read_site_table(spark, site, conn, table, slices))
        except Exception as exc:  # a site that cannot be reached is reported, not fatal
            failed[site] = type(exc).__name__
    if not frames:
        return None, failed
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, failed


def land_sites(spark: SparkSession, connections: Mapping[str, SiteConnection], target_root: str,
               tables=tuple(SOURCE_SCHEMAS), slices: int = 8) -> dict[str, dict[str, str]]:
    """Write every table of every reachable site under ``target_root/<table>.parquet`` partitioned by site;
    returns the unreachable sites per table."""
    failures = {}
    for table in tables:
        df, failed = read_sites(spark, connections, table, slices)
        failures[table] = failed
        if df is not None:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("site")
             .parquet(f"{target_root.rstrip('/')}/{table}.parquet"))
    return failures
