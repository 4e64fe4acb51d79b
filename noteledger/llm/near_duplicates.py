"""Near-duplicate documents by a chosen-path set-similarity join.

A document is the set of its runs of five words, and two documents link if the
Jaccard similarity of their sets is at least 0.8.

Each run of the join splits all documents on one randomly chosen shared token
(a min-hash value of the set), and splits buckets that are still large again on
further tokens, until they are small enough to compare by brute force.  The
number of runs follows from the target recall.  Sketches find the likely pairs;
the texts of the groups these form are then compared exactly.  Exact copies
count as one text throughout.

Defined results: null texts and texts without words link with nothing; shorter
texts count as one run of all their words.  Repeated rows of one id count as
copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from noteledger.llm.cells import bins_for, compare_cells, cut_groups, segments
from noteledger.llm.components import Groups, connected_components
from noteledger.llm.words import shingles

COORDINATES = 64
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 63, COORDINATES, np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, COORDINATES, np.uint64)
#: Rows that one call of a task compares, and the largest part of a group in one
#: comparison, at about 300 bytes a row.
_ROWS_PER_BIN = 20_000
_SKETCHES_PER_PART = 4_000
_BYTES_PER_BIN = 2_000_000
#: Characters of the texts in one part of a group that is compared exactly.
_TEXT_PER_PART = 4_000_000


def sketch(hashes: np.ndarray) -> bytes | None:
    """Min-hash values of a set, 4 bytes each; null for an empty set."""
    if not len(hashes):
        return None
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[start:start + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).tobytes()


@F.arrow_udf(BinaryType())
def _sketches(texts: pa.Array) -> pa.Array:
    return pa.array([sketch(shingles(t.as_buffer())) for t in texts], pa.binary())


def _token(number: Column) -> Column:
    return F.substring("sketch", 4 * (number % COORDINATES) + 1, F.lit(4))


def runs_for(recall: float, similarity: float, levels: int) -> int:
    """Runs after which a pair at the threshold shared a bucket with
    probability ``recall``: a first split on one token, then up to ``levels``
    splits on two tokens each.  This needs tokens of its own for each run:
    runs that shared one would miss the same pairs."""
    kept = similarity * (1 - (1 - similarity) ** 2) ** levels
    return math.ceil(math.log(1 - recall) / math.log(1 - kept))


def _buckets(texts: DataFrame, stage, runs: int, levels: int, limit: int) -> DataFrame:
    """Buckets of texts that share a chosen path: ``group``, ``id``, ``size``
    and ``run``.  No two runs split on the same token, as long as the sketch has
    enough of them."""

    def counted(paths: DataFrame) -> DataFrame:
        sizes = paths.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
        return stage(paths.join(sizes, "group"))

    first = F.posexplode(F.array(*[F.xxhash64(F.lit(r), _token(F.lit(r))) for r in range(runs)]))
    members = counted(texts.select("id", first.alias("run", "group")))
    done = []
    for level in range(levels):
        large = members.where(F.col("size") > limit)
        if large.isEmpty():
            break
        done.append(members.where(F.col("size") <= limit))
        tokens = [runs * (1 + 2 * level + k) + F.col("run") for k in range(2)]
        deeper = F.explode(F.array(*[F.xxhash64("group", t, _token(t)) for t in tokens]))
        members = counted(large.join(texts.select("id", "sketch"), "id").select("id", "run", deeper.alias("group")))
    for more in done:
        members = members.unionByName(more)
    return members


def _likely(least: float):
    """Compare sketches; a member's links aren't counted yet."""

    def compare(table: pa.Table):
        ids, cell = table.column("id").to_numpy(), table.column("cell").to_numpy()
        cross, side = (table.column(c).to_numpy() for c in ("cross", "side"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(-1, COORDINATES)
        groups, near, step = Groups(len(ids)), np.arange(len(ids)), 0
        while len(near):
            step += 1
            near = near[near + step < len(ids)]
            near = near[cell[near] == cell[near + step]]
            # Members already joined through others need no further test.
            a = near[(~cross[near] | (side[near] != side[near + step])) & (groups.label[near] != groups.label[near + step])]
            a = a[(sketches[a] == sketches[a + step]).mean(axis=1) >= least]
            groups.link(a, a + step)
        root = ids[groups.label]
        linked = root != ids
        yield ids[linked], np.zeros(linked.sum()), root[linked]

    return compare


def _exact(similarity: float):
    """Compare the sets of all texts of a cell."""

    def compare(table: pa.Table):
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        cross, side = (table.column(c).to_numpy() for c in ("cross", "side"))
        texts = table.column("text").cast(pa.binary())
        for start, end in segments(table.column("cell").to_numpy()):
            sets = [shingles(t.as_buffer()) for t in texts.slice(start, end - start)]
            sizes = np.array([len(s) for s in sets])
            tokens, index, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            rank = np.cumsum(seen > 1) - 1
            shared = seen[index] > 1
            row, column = np.repeat(np.arange(len(sets)), sizes)[shared], rank[index[shared]]
            common = np.zeros((len(sets), len(sets)), np.float32)
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                some = slice(*np.searchsorted(column, [low, low + 4096]))
                held = np.zeros((len(sets), 4096), np.float32)
                held[row[some], column[some] - low] = 1
                common += held @ held.T
            linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
            np.fill_diagonal(linked, False)
            if cross[start]:
                linked &= side[start:end, None] != side[None, start:end]
            groups = Groups(len(sets))
            groups.link(*np.nonzero(linked))
            any_ = linked.any(axis=1)
            yield ids[start:end][any_], (linked @ copies[start:end])[any_], ids[start:end][groups.label[any_]]

    return compare


def near_duplicate_classes(documents: DataFrame, stage: Callable[[DataFrame], DataFrame], similarity: float = 0.8, recall: float = 0.999, levels: int = 2, limit: int = 1000) -> DataFrame:
    """For each row of ``documents`` (``doc_id``, ``text``): ``doc_id``,
    ``n_links`` (other documents it links with), ``class_id`` (the smallest id
    reachable by links), ``kept`` (whether it is the one of its class that
    stays) and ``text_md5``, which tells texts under one id apart.  ``stage`` writes a table and reads it back.

    Counting the links of ``n`` different texts that are all alike takes
    ``n * n / 2`` comparisons, spread over tasks; copies don't add to it.
    """
    words = F.when(F.col("text").isNotNull() & F.col("doc_id").isNotNull(), F.col("text")).otherwise("")
    profiles = stage(documents.select("doc_id", F.md5(words).alias("digest"), _sketches(words.cast("binary")).alias("sketch"), F.length(words).alias("length")))
    texts = stage(
        profiles.where("sketch is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"), F.first("length").alias("length"))
    )
    members = _buckets(texts, stage, runs_for(recall, similarity, levels), levels, limit)
    cells = cut_groups(members.select("group", "id", "size"), _SKETCHES_PER_PART)
    bins = bins_for(members, _SKETCHES_PER_PART, _ROWS_PER_BIN)
    # Four standard errors of the estimate below the threshold.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    likely = compare_cells(cells.join(texts.select("id", "sketch"), "id"), bins, _likely(least))
    groups = connected_components(likely, stage)

    members = groups.join(texts.select("id", "copies", "length", "digest"), "id").withColumnRenamed("component", "group")
    # Long texts count for several, so that parts are bounded in rows and bytes.
    room = F.greatest(F.lit(1.0), F.col("length") * limit / _TEXT_PER_PART)
    members = stage(members.join(members.groupBy("group").agg(F.sum(room).alias("size")), "group"))
    bins = bins_for(members, limit, _BYTES_PER_BIN, F.col("length"))
    # Large tables always shuffle here; asking for it keeps small ones on the same plan.
    found = members.hint("merge").join(documents.select(F.col("doc_id").alias("id"), "text"), "id").where(F.md5("text") == F.col("digest")).dropDuplicates(["id"])
    cells = cut_groups(found.select("group", "id", "size", "copies", "text"), limit)
    links = stage(compare_cells(cells, bins, _exact(similarity)))
    classes = connected_components(links, stage)

    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    by_text = (
        texts.select("id", "digest", "copies").join(linked, "id", "left").join(classes, "id", "left")
        .select(F.col("digest").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id"))
    )
    # Texts without words match no digest; keys of their own keep them from meeting in one task.
    rows = profiles.select("doc_id", F.col("digest").alias("text_md5"), F.when(F.col("sketch").isNotNull(), F.col("digest")).otherwise(F.xxhash64("doc_id").cast("string")).alias("digest"))
    joined = rows.join(by_text, F.col("digest") == F.col("of"), "left")
    class_id = F.coalesce("class_id", "doc_id")
    return joined.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), class_id.alias("class_id"), F.coalesce(class_id == F.col("doc_id"), F.lit(True)).alias("kept"), "text_md5")
