"""carebridge: a Spark job library that consolidates clinic medical records into a central patient index.

Raw extracts of many clinic databases (one table per source table, stacked, with a ``site`` column) go in;
the patient index, the fact tables (visits, pickups, viral loads, program history, phones), audit logs and a
set of cohort analytics come out. Every job is a DataFrame plan over all sites at once.
"""

__version__ = "0.1.0"

from carebridge.codebook import Codebook, DEFAULT_CODEBOOK
from carebridge.sources.tables import SourceTables

__all__ = ["Codebook", "DEFAULT_CODEBOOK", "SourceTables"]
