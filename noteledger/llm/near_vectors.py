"""Near-duplicate vectors by a subspace pigeonhole join.

Two vectors with cosine ``t`` lie ``2 - 2t`` apart in squared distance once
scaled to length 1.  A random rotation spreads that distance over all
coordinates, which are then split into blocks.  At least one block must hold no
more than its proportional part of it.  So each block is joined on its own by
range: vectors fall into slabs along the block's first coordinate, as wide as
the block's budget, and meet the vectors of their own and the next slab.  Pairs
within the budget of any block are the candidates, and their cosine is computed
exactly in double precision.  The join misses no pair.

Defined results: null and zero vectors and those with null or non-finite
components link with nothing; vectors of different length don't link with each
other; equal vectors count as copies of one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.llm.cells import bins_for, compare_cells, cut_groups, segments
from noteledger.llm.components import Groups, connected_components

_ROWS_PER_BIN = 20_000
#: Allows for rounding in single precision; candidates are checked exactly.
_SLACK = 1e-4


def _rotation(dimension: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def _blocks(dimension: int, blocks: int) -> list[slice]:
    edges = np.linspace(0, dimension, min(blocks, dimension) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _slabs(least: float, blocks: int):
    @F.arrow_udf("array<long>")
    def slabs(vectors: pa.Array) -> pa.Array:
        rows, rotations = [], {}
        for v in vectors:
            v = v.values.to_numpy(zero_copy_only=False).astype(float)
            n = len(v)
            if n not in rotations:
                cuts = _blocks(n, blocks)
                rotations[n] = _rotation(n)[[c.start for c in cuts]], np.sqrt([(2 - 2 * least) * (c.stop - c.start) / n + 2 * _SLACK for c in cuts])
            turn, width = rotations[n]
            rows.append(np.floor(turn @ (v / np.linalg.norm(v)) / width).astype(np.int64))
        return pa.array(rows, pa.list_(pa.int64()))

    return slabs


def _compare(least: float, blocks: int):
    def pairs(turned: np.ndarray, block: int, a: np.ndarray, b: np.ndarray):
        """Index pairs within the block's budget, from no earlier block."""
        cuts = _blocks(turned.shape[1], blocks)
        budget = [(2 - 2 * least) * (c.stop - c.start) / turned.shape[1] + _SLACK for c in cuts]
        x = turned[:, cuts[block]].astype(np.float32)
        norms = (x ** 2).sum(axis=1)
        tile = max(1, 4_000_000 // max(1, len(b)))
        for start in range(0, len(a), tile):
            some = a[start:start + tile]
            other = b[start:] if a is b else b
            near = x[some] @ x[other].T
            near *= -2
            near += norms[some][:, None]
            near += norms[other][None, :]
            i, j = np.nonzero(near <= budget[block] + _SLACK)
            i, j = some[i], other[j]
            if a is b:
                i, j = i[i < j], j[i < j]
            inside = [((turned[i, c] - turned[j, c]) ** 2).sum(axis=1) <= budget[k] for k, c in enumerate(cuts[:block + 1])]
            first = inside[-1] & ~np.any(inside[:-1], axis=0) if block else inside[0]
            yield i[first], j[first]

    def compare(table: pa.Table):
        names = ("id", "cell", "cross", "side", "visitor", "block", "copies", "dimension")
        ids, cell, cross, side, visitor, block, copies, dimension = (table.column(c).to_numpy() for c in names)
        values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        ends = np.cumsum(dimension)
        for start, end in segments(cell):
            n = dimension[start]
            rows = values[ends[start] - n:ends[end - 1]].reshape(-1, n)
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            own, guest = np.flatnonzero(~visitor[start:end]), np.flatnonzero(visitor[start:end])
            meet = [(own, own), (own, guest)]
            if cross[start]:
                far = side[start:end]
                meet = [(own[~far[own]], np.flatnonzero(far)), (guest[~far[guest]], own[far[own]])]
            groups, links = Groups(end - start), np.zeros(end - start)
            turned = rows @ _rotation(n).T
            for i, j in (found for a, b in meet for found in pairs(turned, int(block[start]), a, b)):
                kept = np.einsum("ij,ij->i", rows[i], rows[j]) >= least
                i, j = i[kept], j[kept]
                groups.link(i, j)
                links += np.bincount(i, weights=copies[start + j], minlength=len(links)) + np.bincount(j, weights=copies[start + i], minlength=len(links))
            some = links > 0
            yield ids[start:end][some], links[some], ids[start:end][groups.label[some]]

    return compare


def near_vector_components(vectors: DataFrame, stage: Callable[[DataFrame], DataFrame], least: float = 0.9, blocks: int = 4, limit: int = 16_000) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``,
    ``n_links`` (other vectors with cosine ``least`` or more), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    # Adding 0 turns -0 into 0, so that equal vectors have equal digests.
    digest = F.when(usable, F.sha2(F.array_join(F.transform("embedding", lambda x: x + F.lit(0).cast("float")), ","), 256))
    rows = stage(vectors.select("vec_id", "embedding", digest.alias("digest")))
    distinct = stage(
        rows.where("digest is not null").groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )
    placed = distinct.select("id", "dimension", F.posexplode(_slabs(least, blocks)("vector")).alias("block", "slab"))
    visits = F.explode(F.array(F.struct(F.lit(False).alias("visitor"), F.col("slab").alias("at")), F.struct(F.lit(True).alias("visitor"), (F.col("slab") + 1).alias("at"))))
    members = placed.select("id", "block", "dimension", visits.alias("v")).select("id", "block", "v.visitor", F.xxhash64("dimension", "block", "v.at").alias("group"))
    members = stage(members)
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    # There are few slabs, however many vectors.
    members = members.join(F.broadcast(sizes), "group")
    cells = cut_groups(members, limit).join(distinct.select("id", "copies", "dimension", "vector"), "id")
    links = stage(compare_cells(cells, bins_for(members, limit, _ROWS_PER_BIN), _compare(least, blocks)))
    components = connected_components(links, stage)

    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    by_value = (
        distinct.select("id", "digest", "copies").join(linked, "id", "left").join(components, "id", "left")
        .select(F.col("digest").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    # Unusable vectors match no digest; keys of their own keep them from meeting in one task.
    keys = F.coalesce("digest", F.xxhash64("vec_id").cast("string")).alias("digest")
    joined = rows.select("vec_id", keys).join(by_value, F.col("digest") == F.col("of"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
