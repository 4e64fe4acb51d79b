"""Latest rows per key, whole-row de-duplication and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep every row whose ``order_col`` equals the greatest non-null value of
    its key group; ties are all kept and null times never qualify.

    Nulls are dropped first, so a group whose time is always null disappears.
    The rank window needs one shuffle on the keys; Catalyst adds a window
    group limit, so each task keeps only the top rows of each group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.where(F.col(order_col).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; nulls equal each other, text compares exactly."""
    return df.distinct()


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global ascending order (nulls first) by the given key expressions."""
    return df.orderBy(*[k.asc_nulls_first() for k in keys])
