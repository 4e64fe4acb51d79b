"""Secrets in texts: known patterns, and strings that look random.

Two first-order Markov models over characters are learned from labelled
strings, one of random strings (the values that the patterns find) and one of
ordinary identifiers and words.  A long string is reported as ``random`` when
its log-likelihood ratio exceeds a threshold and no pattern covers it.

Spans count code points, end exclusive, and come sorted by start, then kind in
the order of ``KINDS``.  A null or empty text has no spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.llm.words import as_bytes, word_spans

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
_IS_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SYMBOLS = len(_ALPHABET) + 1
#: The number of each character of the alphabet; 0 is any other byte.
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(_ALPHABET, np.uint8)] = np.arange(1, _SYMBOLS)


def pattern_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """(kind number, start, end, start of the value) of each pattern match, in bytes."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(0, *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [(1, *m.span(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    starts, ends = word_spans(as_bytes(text), _IS_HEX)
    long = ends - starts >= 32
    return found + [(2, int(s), int(e), int(s)) for s, e in zip(starts[long], ends[long])]


def _transitions(codes: np.ndarray) -> np.ndarray:
    """Counts of each character after each other one inside strings."""
    inside = (codes[1:] > 0) & (codes[:-1] > 0)
    return np.bincount(codes[:-1][inside] * _SYMBOLS + codes[1:][inside], minlength=_SYMBOLS ** 2)


def labelled_transitions(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Transition counts of a text's secret values and of everything else."""
    codes = _CODE[as_bytes(text)]
    secret = np.zeros(_SYMBOLS ** 2, np.int64)
    for _, _, end, value in pattern_spans(text):
        secret += _transitions(codes[value:end])
        codes[value:end] = 0
    return secret, _transitions(codes)


@dataclass
class RandomnessModel:
    """Log-likelihood ratio, random to ordinary, of each character transition."""

    ratio: np.ndarray
    least_length: int = 20
    threshold: float = 15.0

    def spans(self, text: bytes) -> list[tuple[int, int, int, float]]:
        """Pattern spans and random strings: kind number, start, end, score."""
        known = pattern_spans(text)
        found = [(kind, start, end, 1.0) for kind, start, end, _ in known]
        codes = _CODE[as_bytes(text)]
        starts, ends = word_spans(codes, np.arange(_SYMBOLS) > 0)
        long = ends - starts >= self.least_length
        starts, ends = starts[long], ends[long]
        if known and len(starts):
            # Known bytes before each place tell whether a string holds any.
            covered = np.zeros(len(text) + 1, np.int32)
            for _, start, end, _ in known:
                covered[start + 1:end + 1] = 1
            covered = np.cumsum(covered)
            free = covered[ends] == covered[starts]
            starts, ends = starts[free], ends[free]
        for start, end in zip(starts.tolist(), ends.tolist()):
            score = float(self.ratio[codes[start:end - 1], codes[start + 1:end]].sum())
            if score > self.threshold:
                found.append((3, start, end, score))
        return sorted(found, key=lambda x: (x[1], x[0]))


def learn_randomness(documents: DataFrame) -> RandomnessModel:
    """Learn both character models from every document's ``text``.

    Tasks add up their rows' counts; a few thousand numbers reach the driver.
    Half of the random model is the uniform distribution, so that it also knows
    alphabets which no sample uses.
    """

    def count(batches):
        total = np.zeros((2, _SYMBOLS ** 2), np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += labelled_transitions(text.as_buffer().to_pybytes())
        at = np.flatnonzero(total.sum(axis=0))
        yield pa.record_batch([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["pair", "secret", "ordinary"])

    texts = documents.where(F.col("text").isNotNull()).select(F.col("text").cast("binary"))
    sums = texts.mapInArrow(count, "pair long, secret long, ordinary long").groupBy("pair").agg(F.sum("secret"), F.sum("ordinary")).toArrow()
    counts = np.zeros((2, _SYMBOLS ** 2))
    counts[:, sums.column(0).to_numpy()] = sums.column(1).to_numpy(), sums.column(2).to_numpy()
    secret, ordinary = (counts + 0.05).reshape(2, _SYMBOLS, _SYMBOLS)
    secret = 0.5 * secret / secret.sum(axis=1, keepdims=True) + 0.5 / (_SYMBOLS - 1)
    return RandomnessModel(np.log(secret) - np.log(ordinary / ordinary.sum(axis=1, keepdims=True)))


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """An array of the text's secrets with kind, span and score."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts:
            raw = x.as_buffer().to_pybytes()
            found = model.spans(raw)
            # Characters that start before each byte, counted once for all spans.
            before = np.concatenate([[0], np.cumsum((as_bytes(raw) & 0xC0) != 0x80)]) if found else None
            rows.append([{"kind": KINDS[k], "start": int(before[s]), "end": int(before[e]), "score": v} for k, s, e, v in found])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.list_(kind))

    return scan(F.coalesce(text, F.lit("")).cast("binary"))


def redact_secrets(text: Column, model: RandomnessModel, mask: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mask``; null stays null."""

    @F.arrow_udf("binary")
    def redact(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts:
            raw = x.as_buffer().to_pybytes()
            done, parts = 0, []
            for _, start, end, _ in model.spans(raw):
                if start >= done:
                    parts += [raw[done:start], mask.encode()]
                done = max(done, end)
            rows.append(b"".join([*parts, raw[done:]]))
        return pa.array(rows, pa.binary())

    return F.when(text.isNotNull(), redact(F.coalesce(text, F.lit("")).cast("binary")).cast("string"))
