"""Filters and lookups shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.sources.tables import SourceTables


def persons(src: SourceTables, *, live: bool = False, patient: bool = False,
            columns: tuple[str, ...] = ("uuid",)) -> DataFrame:
    """One row per (site, person_id) as ``patient_id``, with the requested person columns.

    ``live`` keeps persons with voided = 0; ``patient`` keeps persons whose patient record has voided = 0.
    Exported copies of a person row are identical, so any copy may stand for the person; the dedupe runs on the
    join key, so a following join on (site, patient_id) reuses its partitioning.
    """
    p = src["person"]
    if live:
        p = p.where(F.col("voided") == 0)
    if patient:
        p = p.where(F.col("patient_voided") == 0)
    p = p.select("site", F.col("person_id").alias("patient_id"), *columns)
    if not columns:
        return p.distinct()
    return p.dropDuplicates(["site", "patient_id"])


def patient_keys(src: SourceTables) -> DataFrame:
    """(site, patient_id) of persons registered as live patients (patient_voided = 0)."""
    return persons(src, patient=True, columns=())
