"""Declared schemas of the twelve raw clinic tables.

Reading with a declared schema keeps types stable across sites and files (no inference), and lets the ingest
job reject a file whose columns differ.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


STATE = _struct(
    ("patient_state_id", LongType()),
    ("state", IntegerType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("voided", IntegerType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "clinic_location": _struct(
        ("location_id", LongType()), ("site", StringType()), ("name", StringType()),
        ("description", StringType()), ("uuid", StringType()), ("retired", IntegerType()),
    ),
    "global_property": _struct(
        ("property", StringType()), ("site", StringType()), ("property_value", StringType()),
    ),
    "concept_name": _struct(
        ("concept_name_id", LongType()), ("site", StringType()), ("concept_id", IntegerType()),
        ("name", StringType()), ("locale", StringType()),
    ),
    "encounter_form": _struct(
        ("form_id", LongType()), ("site", StringType()), ("name", StringType()),
    ),
    "person": _struct(
        ("person_id", LongType()), ("site", StringType()), ("uuid", StringType()), ("gender", StringType()),
        ("birthdate", DateType()), ("birthdate_estimated", IntegerType()), ("voided", IntegerType()),
        ("patient_voided", IntegerType()), ("date_created", TimestampNTZType()),
    ),
    "person_name": _struct(
        ("person_name_id", LongType()), ("site", StringType()), ("person_id", LongType()),
        ("given_name", StringType()), ("middle_name", StringType()), ("family_name", StringType()),
        ("preferred", IntegerType()), ("voided", IntegerType()),
    ),
    "person_address": _struct(
        ("person_address_id", LongType()), ("site", StringType()), ("person_id", LongType()),
        ("county_district", StringType()), ("address1", StringType()), ("address2", StringType()),
        ("address5", StringType()), ("address6", StringType()), ("voided", IntegerType()),
    ),
    "patient_identifier": _struct(
        ("patient_identifier_id", LongType()), ("site", StringType()), ("patient_id", LongType()),
        ("identifier", StringType()), ("identifier_type", IntegerType()), ("voided", IntegerType()),
    ),
    "person_attribute": _struct(
        ("person_attribute_id", LongType()), ("site", StringType()), ("person_id", LongType()),
        ("person_attribute_type_id", IntegerType()), ("value", StringType()), ("voided", IntegerType()),
    ),
    "encounter": _struct(
        ("encounter_id", LongType()), ("site", StringType()), ("patient_id", LongType()),
        ("encounter_type", IntegerType()), ("encounter_datetime", TimestampNTZType()),
        ("location_id", LongType()), ("form_id", LongType()), ("voided", IntegerType()),
        ("date_created", TimestampNTZType()),
    ),
    "obs": _struct(
        ("obs_id", LongType()), ("site", StringType()), ("uuid", StringType()), ("person_id", LongType()),
        ("encounter_id", LongType()), ("concept_id", IntegerType()), ("obs_datetime", TimestampNTZType()),
        ("value_coded", IntegerType()), ("value_coded_name_id", LongType()),
        ("value_datetime", TimestampNTZType()), ("value_numeric", DoubleType()), ("value_text", StringType()),
        ("voided", IntegerType()), ("date_created", TimestampNTZType()),
    ),
    "patient_program": _struct(
        ("patient_program_id", LongType()), ("site", StringType()), ("uuid", StringType()),
        ("patient_id", LongType()), ("program_id", IntegerType()), ("date_enrolled", TimestampNTZType()),
        ("date_completed", TimestampNTZType()), ("location_id", LongType()), ("voided", IntegerType()),
        ("states", ArrayType(STATE, True)),
    ),
}

# Later extracts hold only the rows added or changed since the first one, in the same form as their base table.
LATER_EXTRACTS: dict[str, str] = {f"{name}_later": name for name in ("encounter", "obs", "patient_program")}

# The key of a raw row within its site: the table's first column (the property name for site settings).
SOURCE_KEYS: dict[str, str] = {
    name: ("property" if name == "global_property" else schema.fields[0].name)
    for name, schema in SOURCE_SCHEMAS.items()
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
