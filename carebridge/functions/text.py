"""Text expressions: Latin-1 mis-decoding repair, names, identifiers and phone numbers."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carebridge.functions.util import as_col

# Any character above U+00FF means the text cannot be UTF-8 bytes read as Latin-1.
_WIDE_CHAR = r"[^\x00-\xff]"
_HIGH_CHAR = r"[\x80-\xff]"


def latin1_bytes_as_utf8(c) -> Column:
    """The value's Latin-1 bytes read as UTF-8, for values made only of U+0000..U+00FF with at least one
    character at or above U+0080; NULL for other values. The result may be invalid UTF-8."""
    c = as_col(c)
    candidate = (~c.rlike(_WIDE_CHAR)) & c.rlike(_HIGH_CHAR)
    return F.when(candidate, F.encode(c, "ISO-8859-1").cast("string"))


def repaired_or_null(c) -> Column:
    """The repair of a mis-decoded value (its Latin-1 bytes read as UTF-8); NULL for every other value."""
    return F.try_validate_utf8(latin1_bytes_as_utf8(c))


def is_misdecoded(c) -> Column:
    """True when the value is UTF-8 text whose bytes were read as Latin-1 (for example ``JoÃ£o``)."""
    return repaired_or_null(c).isNotNull()


def repair_text(c) -> Column:
    """Repair a mis-decoded value; every other value, NULL included, is returned unchanged."""
    c = as_col(c)
    return F.coalesce(repaired_or_null(c), c)


def full_name(given, middle, family) -> Column:
    """Three name parts joined by single spaces, a missing part read as '' (so a missing middle name leaves
    two spaces)."""
    parts = [F.coalesce(as_col(p), F.lit("")) for p in (given, middle, family)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def padded_identifier(c) -> Column:
    """The identifier followed by one space; NULL stays NULL."""
    return F.concat(as_col(c), F.lit(" "))


def is_blank(c) -> Column:
    """NULL, or empty after removing trailing spaces."""
    c = as_col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def normalise_identifier(c) -> Column:
    """Identifier comparison form: outer spaces removed and '-' read as '/'; empty gives NULL."""
    v = F.translate(F.trim(as_col(c)), "-", "/")
    return F.when(v != F.lit(""), v)


def phone_digits(c) -> Column:
    """The digits of a phone value in order, all other characters removed."""
    return F.regexp_replace(as_col(c), r"[^0-9]", "")


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it); vectorised over Arrow batches."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def name_key(c) -> Column:
    """Matching form of a name: repaired, composed to NFC, lower case, outer spaces trimmed, space runs
    collapsed to one."""
    v = F.lower(nfc(repair_text(c)))
    return F.regexp_replace(F.trim(v), " +", " ")
