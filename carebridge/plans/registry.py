"""Site-level lookups: home locations and the text repair report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.operators import registry, text_repair
from carebridge.plans.sql_parts import HOME, misdecoded, repaired
from carebridge.sources.store import tables

# Expected-result SQL (DuckDB).
DEFAULT_LOCATION_SQL = HOME

_REPAIR_SOURCES = [
    ("person_name", "person_name_id", ("given_name", "middle_name", "family_name")),
    ("person_address", "person_address_id", ("county_district", "address1", "address2", "address5", "address6")),
    ("clinic_location", "location_id", ("name", "description")),
]
ENCODING_REPAIR_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source_table, site, {key} AS row_id, '{col}' AS column_name, {col} AS original, "
    f"{repaired(col)} AS repaired FROM {table} WHERE {misdecoded(col)}"
    for table, key, cols in _REPAIR_SOURCES for col in cols) + "\n)"


def default_location(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each site's home location: the clinic location named by its default_location setting."""
    return registry.home_locations(tables(spark, store), book)


def encoding_repair(spark: SparkSession, store) -> DataFrame:
    """Every mis-decoded name, address and location text value with its repair."""
    return text_repair.misdecoded_values(tables(spark, store))
