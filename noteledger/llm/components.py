"""Groups of linked items: within one task, and across a whole table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Groups:
    """Items 0 to n-1, merged by links; ``label`` is the smallest of a group."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
            open_ = low != high
            if not open_.any():
                return
            np.minimum.at(self.label, high[open_], low[open_])
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]


def connected_components(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest id that each linked id can reach, as ``id``, ``component``.

    ``links`` has columns ``id`` and ``root``.  Each round hangs every
    neighbour of an item onto the smallest one, first the larger neighbours,
    then the smaller; the number of rounds grows with the logarithm of the
    longest chain.  ``stage`` writes a table and reads it back, so no plan
    grows with the rounds and a lost executor costs one round at most.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = pairs.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        joined = pairs.join(least, "id")
        hung = joined.where(F.col("root") > F.col("id")) if larger else joined
        moved = hung.select(F.col("root").alias("id"), F.col("least").alias("root"))
        if not larger:
            moved = moved.union(least.select("id", "least"))
        return moved.where("id != root").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first())

    pairs = stage(links.select(F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).where("id != root").distinct())
    before, now = None, state(pairs)
    while now != before:
        pairs = stage(hang(hang(pairs, True), False))
        before, now = now, state(pairs)
    return pairs.select("id", F.col("root").alias("component")).union(pairs.select("root", "root").distinct())
