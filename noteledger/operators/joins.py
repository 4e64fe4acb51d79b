"""Join-shaped operators: lookups, role joins, existence flags, first match.

None of them forces a join strategy.  Catalyst and adaptive execution choose
broadcast or sort-merge from measured sizes, so a side is broadcast only when
its size at run time is under ``spark.sql.autoBroadcastJoinThreshold``; above
it the join falls back to a shuffle, and skewed keys (one busy account) are
split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remap(c, mapping: tuple) -> Column:
    """Recode one value of a key before joining (e.g. archive type 99 -> 0)."""
    src, dst = mapping
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(src), F.lit(dst)).otherwise(c)



def join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple], how: str = "inner", extra: Column | None = None) -> DataFrame:
    """Equi-join on pairs of (left column, right column), plus an optional
    extra condition.  Column names on both sides must already be distinct."""
    cond = None
    for lc, rc in pairs:
        lcol = left[lc] if isinstance(lc, str) else lc
        rcol = right[rc] if isinstance(rc, str) else rc
        term = lcol == rcol
        cond = term if cond is None else cond & term
    if extra is not None:
        cond = extra if cond is None else cond & extra
    return left.join(right, cond, how)




def flag_exists(df: DataFrame, other: DataFrame, pairs: Sequence[tuple], name: str) -> DataFrame:
    """Add a boolean column telling whether ``df``'s row has a match in
    ``other``.  ``other`` is reduced to its distinct keys first, so the row
    count of ``df`` never changes."""
    rkeys = [rc for _, rc in pairs]
    marker = other.select(*rkeys).distinct().withColumn(name, F.lit(True))
    out = join_on(df, marker, pairs, "left")
    return out.drop(*[marker[k] for k in rkeys]).withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def lookup_first(df: DataFrame, other: DataFrame, pairs: Sequence[tuple], value: str, name: str, default=None) -> DataFrame:
    """One value per row of ``df``: the smallest non-null ``value`` among its
    matches in ``other`` (a deterministic pick of "any match"), else
    ``default``.  ``other`` is aggregated per key before the join (partial
    aggregation on the map side), so the row count of ``df`` never changes."""
    rkeys = [rc for _, rc in pairs]
    firsts = other.where(F.col(value).isNotNull()).groupBy(*rkeys).agg(F.min(value).alias(name))
    out = join_on(df, firsts, pairs, "left")
    out = out.drop(*[firsts[k] for k in rkeys])
    if default is not None:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return out
