"""Detection and repair of text whose UTF-8 bytes were read as Latin-1, across the free-text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.functions.text import is_misdecoded, repair_text
from carebridge.sources.tables import SourceTables

# Table -> (row id column, text columns examined).
REPAIRED_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "person_name": ("person_name_id", ("given_name", "middle_name", "family_name")),
    "person_address": ("person_address_id", ("county_district", "address1", "address2", "address5", "address6")),
    "clinic_location": ("location_id", ("name", "description")),
}


def misdecoded_values(src: SourceTables, columns=None) -> DataFrame:
    """One row per mis-decoded value: source_table, site, row_id, column_name, original, repaired."""
    columns = REPAIRED_COLUMNS if columns is None else columns
    out = None
    for table, (id_col, text_cols) in columns.items():
        long = (src[table]
                .select("site", F.col(id_col).alias("row_id"), *text_cols)
                .unpivot(["site", "row_id"], list(text_cols), "column_name", "original")
                .where(is_misdecoded(F.col("original")))
                .select(F.lit(table).alias("source_table"), "site", "row_id", "column_name", "original",
                        repair_text(F.col("original")).alias("repaired")))
        out = long if out is None else out.unionByName(long)
    return out.distinct()
