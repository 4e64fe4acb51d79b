"""Scalar column expressions.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(c) -> Column:
    """Case- and trailing-blank-insensitive form of a text column.

    Text settings and sort keys compare folded; the output keeps the
    original text.  Leading blanks are significant.
    """
    return F.lower(F.rtrim(_col(c)))


def fold_literal(value: str) -> str:
    """The folded form of a Python string (``lower(rtrim(x))``)."""
    return value.rstrip(" ").lower()


def first_non_null(*cols) -> Column:
    """First non-null argument; an empty string is not null."""
    return F.coalesce(*[_col(c) for c in cols])


def decode_status(c, settings: ExtractSettings = SETTINGS) -> Column:
    """Label of a change-log status code, the unknown label otherwise."""
    c = _col(c)
    expr = None
    for code, label in sorted(settings.status_labels.items()):
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return expr.otherwise(settings.unknown_status_label)


def yes_no(condition: Column) -> Column:
    """'Yes' when the condition holds, 'No' when it fails or is unknown."""
    return F.when(condition, F.lit("Yes")).otherwise(F.lit("No"))


def replace_sentinel(c, sentinel: str, fallback) -> Column:
    """The fallback where the value equals the sentinel; null stays null."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), _col(fallback)).otherwise(c)


def ts_lit(value) -> Column:
    """A zoneless timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double (microsecond precision).

    The subtraction of zoneless times knows no clock changes, whatever the
    session's time zone.
    """
    return (_col(later) - _col(earlier)).cast("interval second").cast("decimal(18,6)").cast("double")


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in hours as a double."""
    return seconds_between(later, earlier) / F.lit(3600.0)
