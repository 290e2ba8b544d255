"""Each site's home location, resolved from its ``default_location`` setting.

The lookup tables are fixed in size (a few rows per site), so the resolved table has at most one row per site
and is broadcast to every job that filters by home location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.sources.tables import SourceTables


def _name_key(c):
    # Location names are compared ignoring case and trailing spaces only.
    return F.lower(F.rtrim(c))


def home_locations(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One row per site with a home location: site, location_id, name, description, uuid (as stored).

    The home location is the clinic location whose name equals the site's ``default_location`` value, ignoring
    case and trailing spaces; retired locations are eligible and the lowest location_id wins.
    """
    wanted = (src["global_property"]
              .where((F.col("property") == book.default_location_property) & F.col("property_value").isNotNull())
              .select("site", _name_key(F.col("property_value")).alias("wanted"))
              .distinct())
    locations = src["clinic_location"].select(
        "site", "location_id", "name", "description", "uuid", _name_key(F.col("name")).alias("wanted"))
    matched = locations.join(wanted, ["site", "wanted"], "left_semi")
    best = matched.groupBy("site").agg(
        F.min(F.struct("location_id", "name", "description", "uuid")).alias("home"))
    return best.select("site", "home.location_id", "home.name", "home.description", "home.uuid")


def local_table(spark, rows, schema) -> DataFrame:
    """A small DataFrame of literal rows, planned on the JVM (no Python worker is needed to read it)."""
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def home_table(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """The home locations as a local table, resolved once per set of source tables.

    The result has at most one row per site and the site lookups do not grow with the data, so it is
    gathered once and embedded in every plan that needs it (a broadcast of a few dozen rows), instead of
    re-running the lookup join in each of them.
    """
    key = f"home:{book.default_location_property}"
    if key not in src.memo:
        homes = home_locations(src, book)
        src.memo[key] = local_table(src.spark, homes.collect(), homes.schema)
    return src.memo[key]


def home_keys(src: SourceTables, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """(site, location_id, location_uuid) of each home location, marked for broadcast: one row per site."""
    return F.broadcast(home_table(src, book).select(
        "site", "location_id", F.col("uuid").alias("location_uuid")))


def known_sites(src: SourceTables) -> DataFrame:
    """Sites present in the location or settings lookups."""
    return (src["clinic_location"].select("site")
            .unionByName(src["global_property"].select("site")).distinct())
