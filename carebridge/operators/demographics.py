"""Each person's first live name, address, identifier and phone.

The "first" record is the live one with the lowest id; preferred flags and identifier types are not consulted.
All parts are stacked and reduced by one grouped aggregation per (site, person), so the person key is shuffled
once and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.text import is_blank
from carebridge.sources.tables import SourceTables

NAME_COLUMNS = ("given_name", "middle_name", "family_name")
ADDRESS_COLUMNS = ("county_district", "address1", "address2", "address5", "address6")


def _first(df: DataFrame, person_col: str, id_col: str, columns, alias: str) -> DataFrame:
    return df.where(F.col("voided") == 0).select(
        "site", F.col(person_col).alias("person_id"),
        F.struct(F.col(id_col).alias("id"), *columns).alias(alias))


def current_demographics(src: SourceTables, *, phone: bool = False,
                         book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """One row per (site, person_id) having a live name, address or identifier (or, with ``phone``, a live
    phone attribute): the parts of the lowest-id live record of each kind, exactly as stored."""
    parts = [
        _first(src["person_name"], "person_id", "person_name_id", NAME_COLUMNS, "n"),
        _first(src["person_address"], "person_id", "person_address_id", ADDRESS_COLUMNS, "a"),
        _first(src["patient_identifier"], "patient_id", "patient_identifier_id", ["identifier"], "i"),
    ]
    if phone:
        attrs = src["person_attribute"].where(
            (F.col("person_attribute_type_id") == book.phone_attribute_type) & ~is_blank(F.col("value")))
        parts.append(_first(attrs, "person_id", "person_attribute_id", ["value"], "t"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    aliases = ["n", "a", "i"] + (["t"] if phone else [])
    per_person = stacked.groupBy("site", "person_id").agg(*[F.min(a).alias(a) for a in aliases])
    cols = [F.col(f"n.{c}").alias(c) for c in NAME_COLUMNS]
    cols += [F.col(f"a.{c}").alias(c) for c in ADDRESS_COLUMNS]
    cols.append(F.col("i.identifier").alias("identifier"))
    if phone:
        cols.append(F.col("t.value").alias("telefone"))
    return per_person.select("site", "person_id", *cols)
