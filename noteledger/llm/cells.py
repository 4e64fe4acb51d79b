"""Compare the members of many groups in tasks of bounded size.

A group too large for one task is cut into parts, and each pair of parts is
compared in a cell of its own.  Small cells share a bin, so that one call
compares many of them.  Only sums and one link per member leave a cell, never
its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "id long, links long, root long"


def _parts(limit: int) -> Column:
    return F.ceil(F.col("size") / limit).cast("int")


def bins_for(members: DataFrame, limit: int, per_bin: int, weight: Column | None = None) -> int:
    """How many bins hold about ``per_bin`` of all rows, or of their ``weight``,
    once the groups are cut: each row then comes once for each part."""
    total = members.agg(F.sum((F.lit(1) if weight is None else weight) * _parts(limit))).first()[0]
    return 1 + int(total or 0) // per_bin


def cut_groups(members: DataFrame, limit: int) -> DataFrame:
    """Cells of groups: from ``group``, ``id`` and ``size`` (of the group) and
    any further columns to ``cell``, ``cross`` and ``side`` instead of group
    and size.  In a cross cell only members of different sides are compared.
    Sizes may count large members as several.

    Written tables of members are far smaller than the rows of their cells.  So
    joins with cells always shuffle them, whatever size Spark estimates."""
    parts = _parts(limit)
    own = F.pmod(F.xxhash64("id", F.lit(3)), parts).cast("int")
    rest = [c for c in members.columns if c not in ("group", "size")]
    spread = members.select("group", *rest, own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cell = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return spread.select(*rest, cell.alias("cell"), (F.col("own") != F.col("other")).alias("cross"), (F.col("own") > F.col("other")).alias("side")).hint("merge")


def deal(cells: DataFrame, bins: int) -> DataFrame:
    """Put whole cells into bins."""
    return cells.withColumn("bin", F.pmod(F.xxhash64("cell", F.lit(5)), F.lit(bins)))


def compare_cells(cells: DataFrame, bins: int, compare: Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> DataFrame:
    """Run ``compare`` on each bin of whole cells, sorted by cell and id.

    It yields arrays of ids, numbers of links, and the smallest linked id.
    """

    def run(table: pa.Table) -> pa.Table:
        found = list(compare(table.sort_by([("cell", "ascending"), ("id", "ascending")]).combine_chunks()))
        columns = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["id", "links", "root"])

    return deal(cells, bins).groupBy("bin").applyInArrow(run, RESULT)


def segments(cell: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and one-past-last row of each run of equal cells."""
    cuts = np.flatnonzero(np.diff(cell)) + 1
    return zip(np.concatenate([[0], cuts]).tolist(), np.concatenate([cuts, [len(cell)]]).tolist())
