"""Benchmark passages in documents, also slightly edited ones.

By the q-gram lemma, a passage of ``m`` characters and a text region within
``k`` edits of it share at least ``m - q + 1 - k * q`` runs of ``q`` characters,
on diagonals no further apart than ``k``.  Shared q-grams are counted in
overlapping bands of diagonals.  Regions that meet the bound are aligned with
the passage inside their band, and reported if the alignment takes at most
``k`` edits.

Texts are compared as lower-case letters and digits with single blanks between
them, in UTF-8 bytes.  The edit budget is a share of the passage's length, less
for short passages, where the lemma asks for it.  Passages of fewer than ``q``
bytes say nothing and are left out.  Null and empty texts contain no passage.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.llm.words import IS_WORD, LOWER, as_bytes

Q = 8
_SLOTS = 20
_PLAIN = np.where(IS_WORD, LOWER, 32).astype(np.uint8)
FOUND = "array<struct<item_id: long, start: int, end: int, edits: int>>"


def normalise(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The text in comparable form, and each byte's place in the original."""
    data = _PLAIN[as_bytes(text)]
    blank = data == 32
    kept = np.flatnonzero(~(blank & np.concatenate([[True], blank[:-1]]))) if len(data) else np.empty(0, int)
    return data[kept], kept


def _slots(data: np.ndarray) -> np.ndarray:
    """A number for each run of ``Q`` bytes.  Different runs may share one; that
    only adds candidates."""
    runs = np.ndarray(max(0, len(data) - Q + 1), "<u8", np.ascontiguousarray(data), 0, (1,)) if len(data) >= Q else np.empty(0, np.uint64)
    return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def banded_alignment(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int, anchored: bool = False) -> tuple[int, int] | None:
    """Fewest edits that turn the passage into a region of the text, and the
    region's end, along the diagonals ``low`` to ``high`` only.  None beyond
    ``budget``.  An anchored region starts where the text does."""
    diagonals = np.arange(low, high + 1)
    far = len(passage) + len(text) + 1
    row = np.where((diagonals >= 0) & (diagonals <= len(text)), diagonals if anchored else 0, far)
    for i, symbol in enumerate(passage, 1):
        at = diagonals + i
        inside = (at >= 1) & (at <= len(text))
        same = np.zeros(len(at), bool)
        same[inside] = text[at[inside] - 1] == symbol
        step = np.where(inside, row + ~same, far)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        step[at == 0] = i
        row = np.minimum.accumulate(step - diagonals) + diagonals
        row[(at < 0) | (at > len(text))] = far
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), int(diagonals[best] + len(passage))


def _apart(places: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Places (edits, start, end) in order of the text; of overlapping ones, that
    with the fewest edits."""
    kept: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(places):
        at = bisect(kept, start, key=lambda x: x[1])
        if (at == 0 or kept[at - 1][2] <= start) and (at == len(kept) or end <= kept[at][1]):
            kept.insert(at, (edits, start, end))
    return kept


class PassageIndex:
    """The q-grams of a bounded set of passages."""

    def __init__(self, passages: list[tuple[int, str]], share: float):
        self.items = [(i, p) for i, t in passages if len(p := normalise(t)[0].tobytes().strip()) >= Q]
        lengths = np.array([len(p) for _, p in self.items], int)
        self.budgets = np.minimum((lengths * share).astype(int), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - self.budgets * Q
        slots = [_slots(np.frombuffer(p, np.uint8)) for _, p in self.items]
        slot = np.concatenate(slots) if slots else np.empty(0, int)
        order = np.argsort(slot, kind="stable")
        self.first = np.searchsorted(slot[order], np.arange((1 << _SLOTS) + 1)).astype(np.int32)
        self.item = np.repeat(np.arange(len(slots)), [len(s) for s in slots])[order]
        self.place = np.concatenate([np.arange(len(s)) for s in slots] or [np.empty(0, int)])[order]

    def search(self, text: str | bytes | None) -> list[dict]:
        """Every place of each passage that the text contains."""
        data, origin = normalise(text)
        slots = _slots(data)
        begin = self.first[slots]
        many = self.first[slots + 1] - begin
        hit = np.flatnonzero(many)
        if not len(hit):
            return []
        many = many[hit]
        posting = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - begin[hit], many)
        item = self.item[posting]
        diagonal = np.repeat(hit, many) - self.place[posting] + (1 << 20)
        width = self.budgets[item] + 1
        bands, counts = np.unique((item.astype(np.int64) << 40) + diagonal // width, return_counts=True)
        # Two neighbouring bands hold every range of ``width`` diagonals.
        both = counts + np.where(np.diff(bands, append=-1) == 1, np.append(counts[1:], 0), 0)
        before = np.where(np.diff(bands, prepend=-2) == 1, 0, counts)
        item = bands >> 40
        found: dict[int, set[tuple]] = {}
        for k in np.flatnonzero(np.maximum(both, before) >= self.least[item]):
            i = int(item[k])
            low = int((bands[k] & ((1 << 40) - 1)) * (self.budgets[i] + 1)) - (1 << 20)
            place = self._align(i, data, low)
            if place:
                found.setdefault(i, set()).add(place)
        size = len(as_bytes(text))
        return [
            {"item_id": self.items[i][0], "start": int(origin[start]), "end": int(origin[end - 1]) + 1 if end else size, "edits": edits}
            for i, places in sorted(found.items()) for edits, start, end in _apart(places)
        ]

    def _align(self, i: int, data: np.ndarray, low: int) -> tuple[int, int, int] | None:
        """Edits, start and end of the passage near a band of diagonals."""
        passage, budget = self.items[i][1], int(self.budgets[i])
        offset = max(0, low - budget)
        region = data[offset:low + len(passage) + 3 * budget + 2]
        exact = region.tobytes().find(passage)
        if exact >= 0:
            return 0, offset + exact, offset + exact + len(passage)
        symbols = np.frombuffer(passage, np.uint8)
        low -= offset
        found = banded_alignment(symbols, region, low - budget, low + 3 * budget + 1, budget)
        if found is None:
            return None
        edits, end = found
        back = banded_alignment(symbols[::-1], region[:end][::-1], -budget, budget, budget, anchored=True)
        return edits, offset + end - (back[1] if back else len(passage)), offset + end


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, share: float = 0.1, block_bytes: int = 4_000_000, scan_bytes: int = 32_000_000) -> DataFrame:
    """One row for each place of a passage in a document: ``doc_id``,
    ``item_id``, ``start`` and ``end`` (code points), and ``edits``.

    A task indexes about ``block_bytes`` of the benchmark at a time, and the
    documents are read once for every ``scan_bytes`` of it, so tasks and driver
    hold a bounded part however large it is.  Repeated benchmark rows count once,
    repeated documents each for themselves.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scans = 1 + total // scan_bytes
    found = None
    for scan in range(scans):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).orderBy("item_id", "text")
        matches = _search(documents, _blocks([tuple(r) for r in some.collect()], block_bytes), share)
        found = matches if found is None else found.unionByName(matches)
    return found


def _blocks(passages: list[tuple[int, str]], block_bytes: int) -> list[list[tuple[int, str]]]:
    """The passages in blocks of about ``block_bytes``."""
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item, text in passages:
        if size >= block_bytes:
            blocks.append([])
            size = 0
        blocks[-1].append((item, text))
        size += len(text.encode())
    return blocks


def _search(documents: DataFrame, blocks: list[list[tuple[int, str]]], share: float) -> DataFrame:
    index: dict[int, PassageIndex] = {}  # of the block searched last

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in texts]
        for k, passages in enumerate(blocks):
            if k not in index:
                index.clear()
                index[k] = PassageIndex(passages, share)
            for matches, x in zip(rows, texts):
                matches += index[k].search(x.as_buffer())
        for matches, x in zip(rows, texts):
            for m in matches:
                later = (as_bytes(x.as_buffer())[:m["end"]] & 0xC0) == 0x80
                m["start"] -= int(np.count_nonzero(later[:m["start"]]))
                m["end"] -= int(np.count_nonzero(later))
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])))

    # Else the optimizer would run the search a second time, to skip empty results.
    once = search.asNondeterministic()
    texts = documents.select("doc_id", once(F.coalesce("text", F.lit("")).cast("binary")).alias("found"))
    return texts.select("doc_id", F.inline("found"))
