"""Row filters with SQL three-valued logic: a null never passes a test."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.functions.expressions import fold_literal, fold_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c



def in_list(c, values: Iterable, folded: bool = False) -> Column:
    """Membership in a literal list; null fails (as does null under NOT)."""
    values = list(values)
    if folded:
        return fold_text(c).isin([fold_literal(v) for v in values])
    return _col(c).isin(values)


def filter_in(df: DataFrame, c, values: Iterable, negate: bool = False, folded: bool = False) -> DataFrame:
    """``IN`` / ``NOT IN`` a literal list; a null value fails both."""
    cond = in_list(c, values, folded)
    if negate:
        cond = _col(c).isNotNull() & ~cond
    return df.where(cond)


def starts_with_folded(c, prefix: str) -> Column:
    """``fold(c) LIKE fold(prefix)%``; null gives null (fails a filter)."""
    return fold_text(c).startswith(prefix.lower())


def filter_prefix(df: DataFrame, c, prefix: str, negate: bool = False) -> DataFrame:
    """``LIKE 'prefix%'`` / ``NOT LIKE 'prefix%'`` on folded text; null fails both."""
    cond = starts_with_folded(c, prefix)
    if negate:
        cond = _col(c).isNotNull() & ~cond
    return df.where(cond)


def unexpired(c, at: Column, inclusive: bool = False) -> Column:
    """No expiry, or an expiry after ``at`` (``>=`` when inclusive)."""
    c = _col(c)
    return c.isNull() | ((c >= at) if inclusive else (c > at))


def filter_unexpired(df: DataFrame, c, at: Column, inclusive: bool = False) -> DataFrame:
    return df.where(unexpired(c, at, inclusive))




def open_or_recent(is_open: Column, time_cols: Iterable, cutoff: Column) -> Column:
    """Open, or any of the given times strictly after the cutoff."""
    cond = F.coalesce(is_open, F.lit(False))
    for c in time_cols:
        cond = cond | F.coalesce(_col(c) > cutoff, F.lit(False))
    return cond
