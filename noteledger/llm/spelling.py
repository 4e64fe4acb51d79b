"""Spelling variants of words, found by a trie over letter counts.

A word is described by how often it has letters of each of a few groups.  One
inserted, deleted or replaced letter changes these counts by at most one
surplus and one deficit.  The words are arranged in a trie by the counts of
successive groups, and a search walks down it, spending that budget.  The words
at the leaves it reaches are then compared letter by letter.

Spark deals out the upper levels: a word goes to its own node and to those that
the budget reaches, and nodes with many words are split by the next group until
they fit a task.  Each pair is met once, from the word that lacks a letter of
the first group in which the two differ.

Defined results: null words are left out; letter case is the caller's matter.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.llm.words import mix, word_hashes

#: Letters whose counts make up the levels of the trie; a last level counts all others.
GROUPS = ("ei", "at", "on", "rs", "hl", "du", "cm")
#: Levels that are dealt out before any node is measured.
_FIRST_LEVELS = 2
#: Budget of a search: nothing spent, the surplus spent, both spent.
_WHOLE, _SURPLUS, _BOTH = 0, 1, 2
_WORDS_AT_ONCE = 20_000


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and where each word ends (with a leading 0)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), np.concatenate([[0], np.cumsum(lengths)])


def letter_counts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word: its letters of each group, then all others."""
    levels = len(GROUPS) + 1
    group = np.full(128, len(GROUPS))
    for k, letters in enumerate(GROUPS):
        group[[ord(c) for c in letters]] = k
    word = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    return np.bincount(word * levels + group[np.minimum(codes, 127)], minlength=(len(ends) - 1) * levels).reshape(-1, levels)


class CountTrie:
    """Words by the counts of successive letter groups."""

    def __init__(self, counts: np.ndarray):
        self.width = int(counts.max(initial=0)) + 3
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for column in counts.T:
            children, node = np.unique(node * self.width + column + 1, return_inverse=True)
            self.levels.append(children)
        self.leaf = node

    def search(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves within one surplus, then one deficit, of each row: row,
        leaf and the budget spent."""
        row, node, spent = np.arange(len(counts)), np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int8)
        for level, children in enumerate(self.levels):
            found = []
            for before, step, after in ((None, 0, None), (_WHOLE, 1, _SURPLUS), (_SURPLUS, -1, _BOTH)):
                some = slice(None) if before is None else spent == before
                key = node[some] * self.width + np.minimum(counts[row[some], level], self.width - 3) + 1 + step
                at = np.minimum(np.searchsorted(children, key), len(children) - 1)
                hit = children[at] == key
                found.append((row[some][hit], at[hit], spent[some][hit] if after is None else np.full(hit.sum(), after, np.int8)))
            row, node, spent = (np.concatenate(x) for x in zip(*found))
        return row, node, spent


def one_edit_apart(codes: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one edit; ``b`` has as many letters
    as ``a``, or one more."""
    first, second, length = ends[a], ends[b], ends[a + 1] - ends[a]
    longer = ends[b + 1] - second - length
    same, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        going = going[same[going] < length[going]]
        going = going[codes[first[going] + same[going]] == codes[second[going] + same[going]]]
        same[going] += 1
    # What follows the edit must be equal too.
    rest = length - same - (1 - longer)
    near, going, step = rest >= 0, np.flatnonzero(rest > 0), 0
    while len(going):
        step += 1
        equal = codes[ends[a[going] + 1] - step] == codes[ends[b[going] + 1] - step]
        near[going[~equal]] = False
        going = going[equal & (rest[going] > step)]
    return near


def near_words(words: list[str], home: np.ndarray, guest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a ``guest`` and a ``home`` word (boolean masks) one edit apart,
    as two arrays of places in ``words``.  Of two words that are both, the pair
    is given once.

    One edit leaves either the first or the last half of the shorter word as it
    is, so only words of a leaf that share such a half are compared.
    """
    codes, ends = _codes(words)
    lengths = np.diff(ends)
    hosts, guests = np.flatnonzero(home), np.flatnonzero(guest)
    if not len(hosts) or not len(guests) or not len(codes):
        return np.empty(0, int), np.empty(0, int)
    counts = letter_counts(codes, ends)
    trie = CountTrie(counts[hosts])

    padded = np.append(codes, 0)

    def halves(size: np.ndarray, last: bool) -> np.ndarray:
        start = ends[1:] - size if last else ends[:-1]
        return word_hashes(padded, start, start + size) ^ mix(size.astype(np.uint64))

    # A word may be met by one of its own length, or by one a letter shorter,
    # whose half is another if the length is even.
    even = hosts[lengths[hosts] % 2 == 0]
    places = np.concatenate([hosts, even])
    leaf = np.concatenate([trie.leaf, trie.leaf[lengths[hosts] % 2 == 0]]).astype(np.uint64)
    indexes = []
    for last in (False, True):
        own, shorter = halves(lengths // 2, last), halves(np.maximum(lengths - 1, 0) // 2, last)
        keys = mix(np.concatenate([own[hosts], shorter[even]]) + leaf)
        order = np.argsort(keys)
        indexes.append((own, shorter, keys[order], places[order]))

    found = []
    for start in range(0, len(guests), _WORDS_AT_ONCE):
        some = guests[start:start + _WORDS_AT_ONCE]
        row, leaf, spent = trie.search(counts[some])
        for own, _, keys, places in indexes:
            key = mix(own[some[row]] + leaf.astype(np.uint64))
            low = np.searchsorted(keys, key)
            row_, low, spent_ = (x[keys[np.minimum(low, len(keys) - 1)] == key] for x in (row, low, spent))
            size = np.searchsorted(keys, keys[low], "right") - low
            a, b = some[np.repeat(row_, size)], places[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
            longer = lengths[b] - lengths[a]
            right = np.where(np.repeat(spent_, size) == _WHOLE, a < b, True) & (longer >= 0) & (longer <= 1)
            a, b, longer = a[right], b[right], longer[right]
            if own is not indexes[0][0]:
                # Pairs that share the first half too are known already.
                first, shorter = indexes[0][:2]
                new = first[a] != np.where(longer == 0, first[b], shorter[b])
                a, b = a[new], b[new]
            near = one_edit_apart(codes, ends, a, b)
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(table: pa.Table) -> pa.Table:
    """The near words of each word in one cell: how many, and the most frequent."""
    table = table.sort_by("word")
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    a, b = near_words(words, table.column("home").to_numpy(), table.column("guest").to_numpy())
    of, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((near, -n[near], of))
    of, near = of[order], near[order]
    which, first, links = np.unique(of, return_index=True, return_counts=True)
    text = table.column("word").combine_chunks()
    return pa.table([text.take(pa.array(which)), pa.array(links), pa.array(n[near[first]]), text.take(pa.array(near[first]))], ["word", "links", "best_n", "best"])


def _letters(level: int) -> Column:
    """How many letters of the level's group a word has."""
    known = "".join(GROUPS) if level == len(GROUPS) else GROUPS[level]
    rest = F.length(F.translate("word", known, ""))
    return rest if level == len(GROUPS) else F.length("word") - rest


def _descend(places: DataFrame, level: int) -> DataFrame:
    """Send each word from its node to the children that its budget reaches."""
    count = _letters(level)

    def child(spent: Column | int, number: Column) -> Column:
        return F.struct((F.lit(spent) if isinstance(spent, int) else spent).cast("int").alias("spent"), number.cast("int").alias("count"))

    own = child(F.col("spent"), count)
    children = F.when(F.col("spent") == _WHOLE, F.array(own, child(_SURPLUS, count + 1)))
    children = children.when((F.col("spent") == _SURPLUS) & (count > 0), F.array(own, child(_BOTH, count - 1))).otherwise(F.array(own))
    return places.select("word", "n", "node", F.explode(children).alias("x")).select("word", "n", F.concat_ws(".", "node", "x.count").alias("node"), "x.spent")


def _cells(places: DataFrame, stage: Callable[[DataFrame], DataFrame], limit: int) -> DataFrame:
    """Words by cell, each with at most about ``limit`` words at ``home`` and
    four times as many ``guest`` words.  Long words count for several."""
    weight = F.ceil(F.length("word") / 64)

    def measured(rows: DataFrame) -> DataFrame:
        # Nodes without words of their own have nothing to find.
        sizes = rows.groupBy("node").agg(F.sum(F.when(F.col("spent") == _WHOLE, weight)).alias("homes"), F.sum(weight).alias("guests")).where("homes > 0 and guests > 1")
        return stage(rows.join(sizes, "node"))

    for level in range(_FIRST_LEVELS):
        places = _descend(places, level)
    places, done = measured(places), []
    for level in range(_FIRST_LEVELS, len(GROUPS) + 1):
        large = places.where(F.col("homes") > limit)
        if large.isEmpty():
            break
        done.append(places.where(F.col("homes") <= limit))
        places = measured(_descend(large, level))
    for more in done:
        places = places.union(more)

    # Words that have all counts in common are cut into parts, and each part meets each.
    rows, columns = F.ceil(F.col("homes") / limit).cast("int"), F.ceil(F.col("guests") / (4 * limit)).cast("int")
    row, column = F.pmod(F.xxhash64("word"), rows), F.pmod(F.xxhash64("word", F.lit(7)), columns)
    as_home = F.transform(F.sequence(F.lit(0), columns - 1), lambda c: F.struct(F.col("row").alias("row"), c.cast("long").alias("column")))
    as_guest = F.transform(F.sequence(F.lit(0), rows - 1), lambda r: F.struct(r.cast("long").alias("row"), F.col("column").alias("column")))
    meets = F.when(F.col("spent") == _WHOLE, F.array_union(as_home, as_guest)).otherwise(as_guest)
    dealt = places.withColumns({"row": row.cast("long"), "column": column.cast("long")}).select("*", F.explode(meets).alias("x"))
    return dealt.select(
        "word", "n", F.concat_ws("/", "node", "x.row", "x.column").alias("cell"),
        ((F.col("spent") == _WHOLE) & (F.col("x.row") == F.col("row"))).alias("home"), (F.col("x.column") == F.col("column")).alias("guest"),
    )


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words of the column ``word`` with their number ``n``."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def spelling_variants(counted: DataFrame, stage: Callable[[DataFrame], DataFrame], ratio: int = 10, limit: int = 50_000) -> DataFrame:
    """For each row of ``counted`` (distinct ``word``, number ``n``): ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words one edit apart are near.  A word's form is its most frequent near
    word (the first in code-point order among equals) if that is at least
    ``ratio`` times as frequent, and its root is where forms lead in the end.
    ``stage`` writes a table and reads it back.
    """
    counted = stage(counted.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    start = counted.select("word", "n", F.lit(None).cast("string").alias("node"), F.lit(_WHOLE).alias("spent"))
    found = _cells(start, stage, limit).groupBy("cell").applyInArrow(_compare, "word string, links long, best_n long, best string")
    best = found.groupBy("word").agg(F.sum("links").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("x"))
    has_form = -F.col("x.less") >= ratio * F.col("n")
    forms = stage(
        counted.join(best, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("x.best")).alias("form"), F.when(has_form, -F.col("x.less")).alias("form_n"))
    )
    # Each round doubles the steps taken; a form is ratio times as frequent, so chains are short.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
