"""Phrases whose words stand together more often than their parts do apart.

Texts are read four times.  The first pass counts words, the second pairs of
frequent words, the third runs of three and four words that consist of frequent
pairs.  Within a task words get numbers by their frequency, and pairs of numbers
fall into square tiles: tiles with many pairs are counted in a dense table, the
others by sorting.  Frequent pairs are then numbered anew, like words, so that
the same count finds the longer phrases.

These passes count hashes, which Spark adds up, and leave a filter of bounded
size that tells tasks what may be frequent.  The last pass spells out what passes
the filters and counts it exactly, so what a filter lets through by mistake only
costs time.

Defined results: a null text is empty; a null language is ``und``; repeated rows
count each time; an empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteledger.llm.words import LOWER, as_bytes, mix, word_hashes, word_spans

#: Bytes of text that a task counts at once.
_CHUNK = 4_000_000
_TILE = 512
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0B\x0C\r", np.uint8))
_IS_WORD = ~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])
#: Bits of the frequency filter: per frequent phrase, and at most.
_BITS_PER_PHRASE, _MOST_BITS = 16, 1 << 30
#: Bits in one block that Spark's bitmap functions build.
_BLOCK = 32_768


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs.  Small numbers must
    be the frequent ones."""
    if not len(a):
        return a, b, a
    across = int(b.max()) // _TILE + 1
    tile = a // _TILE * across + b // _TILE
    order = np.argsort(tile, kind="stable")
    a, b, tile = a[order], b[order], tile[order]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(tile)) + 1, [len(a)]])
    dense = np.flatnonzero(np.diff(cuts) >= _TILE * _TILE // 8)
    found, sparse = [], np.ones(len(a), bool)
    for start, end in zip(cuts[dense].tolist(), cuts[dense + 1].tolist()):
        corner = a[start] // _TILE * _TILE, b[start] // _TILE * _TILE
        table = np.bincount((a[start:end] - corner[0]) * _TILE + b[start:end] - corner[1])
        cell = np.flatnonzero(table)
        found.append((cell // _TILE + corner[0], cell % _TILE + corner[1], table[cell]))
        sparse[start:end] = False
    width = int(b.max()) + 1
    keys, counts = np.unique(a[sparse] * width + b[sparse], return_counts=True)
    found.append((keys // width, keys % width, counts))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the keys by falling frequency, where each number first
    occurs, and how often it does."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[inverse], first[order], counts[order]


class Filter:
    """A bitmap of hashes that may be frequent."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys % np.uint64(len(self.bits) * 8)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(31) + right)


class Passage:
    """The words of some texts, each with a hash of it and its language."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        data = LOWER[as_bytes(b"\n".join(texts))]
        self.starts, self.ends = word_spans(data, _IS_WORD)
        document = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, "right")
        names, code = np.unique(np.array(languages, object), return_inverse=True)
        seeds = [word_hashes(x, np.array([0]), np.array([len(x)]))[0] for x in (as_bytes(n + "\0") for n in names)]
        self.names, self.language = names, code[document]
        self.keys = word_hashes(data, self.starts, self.ends) ^ np.array(seeds, np.uint64)[self.language]
        # All words with one blank after each, so that a run of words is one slice.
        lengths = self.ends - self.starts
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = _IS_WORD[data]
        blank = ~inside
        inside[self.ends] = True
        self.spelling = np.where(blank, 0x20, np.append(data, 0x20)).astype(np.uint8)[inside]
        self.offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[data], dtype=np.int32)])[self.starts]
        #: Whether a word and the next one stand in one piece of text.
        self.follows = np.append(breaks[:-1] == breaks[1:], [False] * min(1, len(breaks)))

    def pairs(self, words: Filter) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where pairs of frequent words start, the number of each word, and
        the hash and first place of each number."""
        known = words.holds(self.keys)
        at = np.flatnonzero(self.follows[:-1] & known[:-1] & known[1:]) if len(known) else np.empty(0, int)
        used = np.zeros(len(known), bool)
        used[at] = used[at + 1] = True
        number = np.zeros(len(known), np.int64)
        number[used], first, _ = _ranked(self.keys[used])
        first = np.flatnonzero(used)[first]
        return at, number, self.keys[first], first

    def hashes(self, filters: list[Filter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes and counts of the words, or with a filter for words of pairs,
        or with one for pairs too of phrases of three and four words."""
        if not filters:
            yield np.unique(self.keys, return_counts=True)
        elif len(filters) == 1:
            at, word, keys, _ = self.pairs(*filters)
            a, b, counts = count_pairs(word[at], word[at + 1])
            yield _joined(keys[a], keys[b]), counts
        else:
            for _, _, keys, _, counts in self.longer(*filters):
                yield keys, counts

    def longer(self, words: Filter, pairs: Filter) -> Iterator[tuple]:
        """Three words, then four: the first places of both parts, the hash of
        the whole, the length of the second part, and the count."""
        at, word, word_keys, word_first = self.pairs(words)
        joined = _joined(self.keys[at], self.keys[at + 1])
        frequent = pairs.holds(joined)
        at, joined = at[frequent], joined[frequent]
        pair, starts = np.zeros(len(self.keys) + 2, np.int64), np.zeros(len(self.keys) + 2, bool)
        pair[at], first, _ = _ranked(joined)
        starts[at] = True
        keys, first = joined[first], at[first]
        three = at[starts[at + 1]]
        four = three[starts[three + 2]]
        for places, second, second_keys, second_first, size in ((three, word, word_keys, word_first, 1), (four, pair, keys, first, 2)):
            a, b, counts = count_pairs(pair[places], second[places + 2])
            yield first[a], second_first[b], _joined(keys[a], second_keys[b]), size, counts

    def spelled(self, first: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each place on, with single blanks between."""
        starts, lengths = self.offsets[first], self.offsets[first + size] - 1 - self.offsets[first]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        letters = self.spelling[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())

    def phrases(self, words: Filter, pairs: Filter, longer: Filter) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Languages, spellings and counts of all phrases that pass."""
        names = pa.array(self.names.tolist(), pa.string())
        # All words of a language count as the empty phrase.
        yield names, pa.array([""] * len(names), pa.string()), np.bincount(self.language, minlength=len(names))
        known = np.flatnonzero(words.holds(self.keys))
        at = self.pairs(words)[0]
        joined = _joined(self.keys[at], self.keys[at + 1])
        frequent = pairs.holds(joined)
        for places, keys, size in ((known, self.keys[known], 1), (at[frequent], joined[frequent], 2)):
            _, first, counts = _ranked(keys)
            first = places[first]
            yield names.take(pa.array(self.language[first])), self.spelled(first, size), counts
        for first, second, keys, size, counts in self.longer(words, pairs):
            kept = longer.holds(keys)
            first, second = first[kept], second[kept]
            phrase = pc.binary_join_element_wise(self.spelled(first, 2), self.spelled(second, size), " ")
            yield names.take(pa.array(self.language[first])), phrase, counts[kept]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Passage]:
    """Languages and texts in passages of a bounded size, or one text each."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = text.as_buffer().to_pybytes()
            if size and size + len(raw) > _CHUNK:
                yield Passage(texts, languages)
                texts, languages, size = [], [], 0
            texts.append(raw)
            languages.append(language)
            size += len(raw) + 1
    if texts:
        yield Passage(texts, languages)


def _frequent_filter(texts: DataFrame, filters: list[Broadcast], stage: Callable[[DataFrame], DataFrame], least: int) -> Broadcast:
    """A filter for the words, pairs or longer phrases that occur ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Filter(f.value) for f in filters]
        for passage in _passages(batches):
            for keys, counts in passage.hashes(known):
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    frequent = stage(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"))
    bits = min(_MOST_BITS, max(_BLOCK, 1 << (_BITS_PER_PHRASE * frequent.count()).bit_length()))
    # The remainder by a power of two is the same for signed and unsigned numbers.
    at = F.pmod("key", F.lit(bits))
    blocks = frequent.groupBy(F.floor(at / _BLOCK).alias("block")).agg(F.bitmap_construct_agg(at % _BLOCK).alias("bits")).toArrow()
    bitmap = np.zeros((bits // _BLOCK, _BLOCK // 8), np.uint8)
    for block, found in zip(blocks.column("block").to_pylist(), blocks.column("bits")):
        bitmap[block] = np.frombuffer(found.as_py(), np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bitmap.ravel())


def frequent_phrases(documents: DataFrame, stage: Callable[[DataFrame], DataFrame], least: int) -> DataFrame:
    """Runs of one to four words that occur ``least`` times in a language, and
    the number of all its words as the empty phrase: ``lang``, ``phrase``, ``n``."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    filters: list[Broadcast] = []
    for _ in range(3):
        filters.append(_frequent_filter(texts, list(filters), stage, least))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Filter(f.value) for f in filters]
        for passage in _passages(batches):
            for lang, phrase, n in passage.phrases(*known):
                yield pa.record_batch([lang, phrase, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stage(counted.where((F.col("n") >= least) | (F.col("phrase") == "")))


def _part(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(documents: DataFrame, stage: Callable[[DataFrame], DataFrame], least: int = 30, most: int = 2000, share: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language of
    ``documents`` (``lang``, ``text``): ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.

    A phrase occurs ``a`` times, at least ``least``; ``n`` is the number of all
    words.  Cut in two, its parts occur ``l`` and ``r`` times, and its score is
    the share ``2 a / (l + r)`` in millionths at the cut where that is lowest.
    Phrases that mostly, in ``share`` percent of their places, belong to a
    longer one are left out.  ``stage`` writes a table and reads it back.
    """
    counted = frequent_phrases(documents, stage, least)
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    found = counted.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    candidates = found.where(F.size("words") > 1)

    # Parts of a frequent phrase are as frequent, so they are all there.
    number = F.size("words")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), number - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("first"), _part(F.col("words"), F.col("cut") + 1, number).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("x"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), number - 1), lambda k: F.transform(F.sequence(F.lit(1), number - k + 1), lambda i: _part(F.col("words"), i, k))))
    within = candidates.where(number > 2).select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < share * F.col("a"), F.lit(True)))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "x.l", "x.r", "x.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    # A language's best are among the best of its parts, so no task sorts a whole language.
    for keys in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= most)
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
