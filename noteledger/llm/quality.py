"""Text quality scored by a factorisation machine.

Features are the hashed words of a text, statistics of its structure and any
numeric metadata columns.  Pairwise interactions between features have low
rank, so a text is scored in time linear in its features:
``sum_f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2) / 2``.

Defined results: a null or empty text is scored from its (zero) statistics;
null metadata counts as 0; without labelled documents every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.llm.words import IS_PRINT, LOWER, as_bytes, word_hashes, word_spans

WORD_BUCKETS = 1 << 13
STATISTICS = 14
_BYTES = np.arange(256)
#: Bytes by kind: letter, capital, digit, blank, other sign.
_KIND = np.select(
    [(_BYTES >= 65) & (_BYTES <= 90), ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128), (_BYTES >= 48) & (_BYTES <= 57), _BYTES <= 32],
    [1, 0, 2, 3], 4,
)


def features(text: str | bytes | None, metadata: tuple[float, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the non-zero features of one text."""
    data = as_bytes(text)
    size = max(1, len(data))
    by_byte = np.bincount(data, minlength=256)
    kinds = np.bincount(_KIND, weights=by_byte, minlength=5) / size
    starts, ends = word_spans(data, IS_PRINT)
    hashes = word_hashes(LOWER[data], starts, ends)
    words = max(1, len(hashes))
    lengths = ends - starts
    repeats = np.count_nonzero(hashes[1:] == hashes[:-1]) / words
    bare = np.count_nonzero(lengths == 1) / words
    distinct, counts = np.unique(hashes, return_counts=True)
    dense = np.array([
        *kinds, repeats, bare, len(distinct) / words, counts.max(initial=0) / words,
        min(4.0, lengths.mean() / 8) if len(lengths) else 0.0, by_byte[10] / words,
        np.log1p(len(data)) / 10, np.log1p(len(hashes)) / 10, 1.0 if not len(hashes) else 0.0,
        *(float(np.sign(x) * np.log1p(abs(x)) / 10) if x is not None and np.isfinite(x) else 0.0 for x in metadata),
    ])
    buckets = np.bincount((distinct >> np.uint64(51)).astype(np.int64), weights=counts, minlength=WORD_BUCKETS)
    used = np.flatnonzero(buckets)
    values = np.sqrt(buckets[used] / words)
    return np.concatenate([np.arange(len(dense)), used + len(dense)]), np.concatenate([dense, values])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of label 1."""
        v = self.factors[index] * value[:, None]
        pairs = (v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum() / 2
        z = self.bias + self.weights[index] @ value + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, rank: int = 4, epochs: int = 12, batch: int = 64, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by mini-batch gradient descent with adaptive steps; repeatable."""
    random = np.random.default_rng(7)
    model = np.zeros((size + 1, rank + 1))
    model[:size, 1:] = random.normal(0, 0.05, (size, rank))
    first, second, step = np.zeros_like(model), np.zeros_like(model), 0
    for _ in range(epochs if len(rows) else 0):
        for some in np.array_split(random.permutation(len(rows)), -(-len(rows) // batch)):
            index = np.concatenate([rows[i][0] for i in some])
            value = np.concatenate([rows[i][1] for i in some])[:, None]
            row = np.repeat(np.arange(len(some)), [len(rows[i][0]) for i in some])
            cuts = np.flatnonzero(np.diff(row, prepend=-1))
            at = model[index]
            sums = np.add.reduceat(at * value, cuts)
            squares = np.add.reduceat((at[:, 1:] * value) ** 2, cuts).sum(axis=1)
            z = model[size, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[some]) / len(some)
            slope = np.concatenate([value, value * sums[row, 1:] - at[:, 1:] * value ** 2], axis=1) * error[row, None]
            gradient = decay * model
            for k in range(rank + 1):
                gradient[:, k] += np.bincount(index, weights=slope[:, k], minlength=size + 1)
            gradient[size] = 0
            gradient[size, 0] = error.sum()
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            model -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(float(model[size, 0]), model[:size, 0].copy(), model[:size, 1:].copy())


def _metadata(columns: list[Column]) -> Column:
    return F.array(*[c.cast("double") for c in columns]) if columns else F.array().cast("array<double>")


def learn_quality(sample: DataFrame, metadata: list[Column] = ()) -> FactorisationMachine:
    """Fit on a bounded ``sample`` with columns ``text`` and ``label`` (0 or 1).
    Tasks extract the features; the driver gets those of the sample only."""

    @F.arrow_udf("struct<index: array<int>, value: array<float>>")
    def extract(texts: pa.Array, extra: pa.Array) -> pa.Array:
        found = [features(t.as_buffer(), tuple(m)) for t, m in zip(texts, extra.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([i for i, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))],
            ["index", "value"],
        )

    made = extract(F.coalesce("text", F.lit("")).cast("binary"), _metadata(list(metadata)))
    table = sample.select("doc_id", "label", made.alias("x")).select("doc_id", "label", "x.index", "x.value").toArrow().sort_by("doc_id")
    rows = [(i.values.to_numpy(), v.values.to_numpy().astype(float)) for i, v in zip(table.column("index"), table.column("value"))]
    return fit(rows, table.column("label").to_numpy(), STATISTICS + len(metadata) + WORD_BUCKETS)


def quality_score(text: Column, model: FactorisationMachine, metadata: list[Column] = ()) -> Column:
    """Probability from 0 to 1 that the text has label 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, extra: pa.Array) -> pa.Array:
        return pa.array([model.score(*features(t.as_buffer(), tuple(m))) for t, m in zip(texts, extra.to_pylist())], pa.float64())

    return score(F.coalesce(text, F.lit("")).cast("binary"), _metadata(list(metadata)))
