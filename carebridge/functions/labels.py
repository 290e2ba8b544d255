"""Decoding of program states, viral-load answers and attribute types into the central tables' labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebridge.codebook import DEFAULT_CODEBOOK, Codebook
from carebridge.functions.util import as_col


def decode(c, labels: Mapping[int, str], default=None) -> Column:
    """A CASE chain mapping codes to labels; unknown codes give ``default``."""
    c = as_col(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def state_label(c, book: Codebook = DEFAULT_CODEBOOK, codes=None) -> Column:
    labels = book.state_labels if codes is None else {k: book.state_labels[k] for k in codes}
    return decode(c, labels)


def viral_load_label(c, book: Codebook = DEFAULT_CODEBOOK) -> Column:
    return decode(c, book.viral_load_labels, "")


def plain_number(c) -> Column:
    """A double as plain decimal text: no exponent, no trailing zeros (1000.0 gives '1000', 0.5 '0.5')."""
    c = as_col(c)
    # Each cast turns into text on its own: a common decimal type of the two would drop the fraction.
    fixed = F.coalesce(c.try_cast("decimal(38,18)").cast("string"), c.try_cast("decimal(38,0)").cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(c.isNotNull(), F.coalesce(trimmed, c.cast("string")))


def viral_load_value(numeric, coded, book: Codebook = DEFAULT_CODEBOOK) -> Column:
    """The number when present, else the label of the coded answer ('' for unknown or missing codes)."""
    return F.coalesce(plain_number(numeric), viral_load_label(coded, book))


def viral_load_type(coded, book: Codebook = DEFAULT_CODEBOOK) -> Column:
    """'Numerico' when the coded answer is missing, else 'Qualitativa', whatever the number holds."""
    return F.when(as_col(coded).isNull(), F.lit(book.numeric_result_label)).otherwise(
        F.lit(book.coded_result_label))
