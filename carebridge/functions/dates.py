"""Date expressions: the run cutoff, ages, lateness and the legacy slash-date text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from carebridge.functions.util import as_col, as_date

LEGACY_DATE_FORMAT = "yyyy/MM/dd"
PATIENT_DATE_FORMAT = "dd/MM/yyyy"
LEGACY_SENTINEL = "2000/01/01"


def date_lit(value) -> Column:
    return F.lit(as_date(value)).cast(DateType())


def cutoff_ts(as_of) -> Column:
    """Midnight at the start of the run date, as a zone-less timestamp. A record at 09:00 on the run date
    falls after it."""
    return F.lit(as_date(as_of)).cast(TimestampNTZType())


def age_years(birthdate, as_of) -> Column:
    """Days from birth to the run date over 365, rounded to the nearest whole year."""
    return F.round(F.datediff(date_lit(as_of), as_col(birthdate)) / F.lit(365)).cast("int")


def days_late(next_date, as_of) -> Column:
    """Days from the calendar date of ``next_date`` to the run date; negative when the date lies ahead."""
    return F.datediff(date_lit(as_of), F.to_date(as_col(next_date)))


def month_start(c) -> Column:
    return F.trunc(as_col(c), "month")


def legacy_text(c) -> Column:
    """A date rendered as yyyy/MM/dd text."""
    return F.date_format(as_col(c), LEGACY_DATE_FORMAT)


def patient_text(c) -> Column:
    """A date rendered as dd/MM/yyyy text, the form of the staged patient extract."""
    return F.date_format(as_col(c), PATIENT_DATE_FORMAT)


def parse_legacy(c, sentinel: str = LEGACY_SENTINEL) -> Column:
    """yyyy/MM/dd text back to a date; the sentinel and text that is not such a date give NULL."""
    c = as_col(c)
    strict = c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    parsed = F.try_to_timestamp(c, F.lit(LEGACY_DATE_FORMAT)).cast(DateType())
    return F.when(strict & (c != F.lit(sentinel)), parsed)
