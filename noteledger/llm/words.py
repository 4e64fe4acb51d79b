"""Fast word and byte features of one text, for code that runs inside tasks.

Every function takes one text as UTF-8 bytes, so memory is bounded by the
longest text.  Word hashes are exact 64-bit polynomials over the word's bytes,
computed for all words of a text at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and every byte of a non-ASCII character.
IS_WORD = (((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))
#: Everything but ASCII white space and control bytes.
IS_PRINT = _BYTES > 32


def as_bytes(text: str | bytes | None) -> np.ndarray:
    """The text as an array of UTF-8 bytes; null is empty."""
    if isinstance(text, str):
        text = text.encode("utf-8", "surrogatepass")
    return np.frombuffer(text or b"", np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(max(n, 1 << 16), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:n]


def word_spans(data: np.ndarray, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last byte of each word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts])


def shingles(text: str | bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` white-space separated
    words.  A shorter text has one shingle of all its words; a text without
    words has none."""
    data = as_bytes(text)
    starts, ends = word_spans(data, IS_PRINT)
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes = word_hashes(data, starts, ends)
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(31) + hashes[k:k + n])
    return np.unique(total)


def letter_runs(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """Every run of Latin letters in ``text`` of at least ``least_length``
    letters, with A-Z in lower case: ``doc_id``, ``word``."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00C0-\u00FF]{{{least_length},}}+"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word"))
    return documents.select("doc_id", runs.alias("word")).select("doc_id", word.alias("word"))
