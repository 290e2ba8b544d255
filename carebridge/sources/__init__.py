"""Readers for the raw clinic extracts and the central tables."""

from carebridge.sources.tables import SourceTables

__all__ = ["SourceTables"]
