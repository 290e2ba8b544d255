"""Access to the twelve raw clinic tables, read with declared schemas.

Each table stacks the extracts of all sites and carries a ``site`` column; integer ids are unique only within a
site, so every key used by the jobs includes ``site``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carebridge.schemas import LATER_EXTRACTS, SOURCE_SCHEMAS


class SourceTables:
    """The raw tables of one store, read lazily.

    ``root`` is a folder holding ``<table>.parquet`` (a file or a folder of files, possibly partitioned by
    site). ``frames`` overrides single tables with DataFrames, for example a stream or a filtered history.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.memo: dict[str, DataFrame] = {}
        self._read: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no table {name!r} and no store folder")
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        form = LATER_EXTRACTS.get(name, name)
        if form not in SOURCE_SCHEMAS:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = self.spark.read.schema(SOURCE_SCHEMAS[form]).parquet(self.path(name))
        return self._read[name]

    def with_frames(self, **frames: DataFrame) -> "SourceTables":
        """A copy where the named tables are replaced by the given DataFrames."""
        replaced = SourceTables(self.spark, self.root, {**self._frames, **frames})
        if not set(frames) & {"clinic_location", "global_property"}:
            replaced.memo.update(self.memo)
        return replaced

    def filtered(self, **conditions) -> "SourceTables":
        """A copy where the named tables keep only rows meeting a Column condition."""
        return self.with_frames(**{name: self[name].where(cond) for name, cond in conditions.items()})
