"""Raw extract ingest as a job."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from carebridge.session import shared_folder
from carebridge.sources.ingest import ingest


def raw_extract_ingest(spark: SparkSession, store: str, target_root: str | None = None) -> DataFrame:
    """Read the twelve raw extracts with declared schemas into a site-partitioned store; returns per table
    and site: rows read, repeated, rejected (quarantined) and stored."""
    if target_root is None:
        key = hashlib.sha1(os.path.abspath(str(store)).encode()).hexdigest()[:16]
        target_root = shared_folder(spark, "carebridge", "raw-store", key)
    return ingest(spark, str(store), target_root)


def _ingest_sql() -> str:
    from carebridge.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
    parts = []
    for name, schema in SOURCE_SCHEMAS.items():
        key = SOURCE_KEYS[name]
        parts.append(f"""SELECT '{name}' AS table_name, site, CAST(sum(copies) AS BIGINT) AS rows_read,
       CAST(sum(copies) - count(*) AS BIGINT) AS rows_repeated,
       count(*) FILTER (WHERE bad) AS rows_rejected, count(*) FILTER (WHERE NOT bad) AS rows_stored
FROM (SELECT *, site IS NULL OR {key} IS NULL OR count(*) OVER (PARTITION BY site, {key}) > 1 AS bad
      FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)) GROUP BY site""")
    return "\nUNION ALL\n".join(parts)


# Expected-result SQL (DuckDB) of the ingest statistics, used by the tests.
RAW_EXTRACT_INGEST_SQL = _ingest_sql()
