"""Resolve a job's ``store`` argument: a folder of raw tables or an already built ``SourceTables``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from carebridge.sources.tables import SourceTables


def tables(spark: SparkSession, store) -> SourceTables:
    if isinstance(store, SourceTables):
        return store
    return SourceTables(spark, str(store))
