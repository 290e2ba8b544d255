"""Per-patient cohort signals as jobs: start date, latest appointment, open exit state, death, demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.operators import cohort, demographics
from carebridge.plans.sql_parts import APPOINTMENT, DEATH, DEMOGRAPHICS, EXIT, HOME, START, with_ctes
from carebridge.sources.store import tables

DEFAULT_AS_OF = "2022-04-01"

# Expected-result SQL (DuckDB) at the default parameters.
ART_START_DATE_SQL = with_ctes([("home", HOME)], START.format(as_of=DEFAULT_AS_OF))
LATEST_APPOINTMENT_SQL = with_ctes([("home", HOME)], APPOINTMENT.format(as_of=DEFAULT_AS_OF, grace=28))
OPEN_EXIT_STATE_SQL = with_ctes([("home", HOME)], EXIT.format(as_of=DEFAULT_AS_OF))
CAUSE_OF_DEATH_SQL = DEATH
CURRENT_DEMOGRAPHICS_SQL = DEMOGRAPHICS


def art_start_date(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each patient's therapy start date (start_ts) and the signal that set it (start_source)."""
    return cohort.art_start_date(tables(spark, store), as_of, book)


def latest_appointment(spark: SparkSession, store, as_of=DEFAULT_AS_OF, grace_days: int = 28,
                       book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each patient's latest booked date, days late and retention status."""
    return cohort.latest_appointment(tables(spark, store), as_of, grace_days, book)


def open_exit_state(spark: SparkSession, store, as_of=DEFAULT_AS_OF, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each patient's open exit state in the therapy program at the home location."""
    return cohort.open_exit_state(tables(spark, store), as_of, book)


def cause_of_death(spark: SparkSession, store, book: Codebook = DEFAULT_CODEBOOK) -> DataFrame:
    """Each person's recorded death with its cause name."""
    return cohort.cause_of_death(tables(spark, store), book)


def current_demographics(spark: SparkSession, store) -> DataFrame:
    """Each person's first live name, address and identifier."""
    return demographics.current_demographics(tables(spark, store))
