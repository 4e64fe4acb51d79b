"""Toxicity scored by multiple-instance learning.

Only whole documents are labelled, but the offence sits in single sentences.
Each sentence gets a probability from its words, and a document is toxic if any
of its sentences is: ``1 - (1 - leak) * prod(1 - p_sentence)``, a noisy-or.
The leak takes up labels that no sentence explains.  Document labels train the
sentence scores, which then locate the offending sentences.

Defined results: a null or empty text has no sentence and scores the leak
alone; without labelled documents every score is 0.  Spans are code points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.llm.words import IS_WORD, LOWER, as_bytes, word_hashes, word_spans

RESULT = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
#: Lengths in bytes of the word beginnings that count besides whole words.
STEMS = (5, 6, 7)
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def sentence_words(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words and of their beginnings, the sentence of each,
    the text's bytes, and the bytes that end a sentence.

    Beginnings let inflected and compound forms of an offensive word count.
    """
    data = LOWER[as_bytes(text)]
    starts, ends = word_spans(data, IS_WORD)
    breaks = np.flatnonzero(_ENDS[data])
    sentence = np.searchsorted(breaks, starts)
    hashes, sentences = [word_hashes(data, starts, ends)], [sentence]
    for length in STEMS:
        long = ends - starts > length
        hashes.append(word_hashes(data, starts[long], starts[long] + length) ^ np.uint64(length))
        sentences.append(sentence[long])
    return np.concatenate(hashes), np.concatenate(sentences), data, breaks


@dataclass
class ToxicityModel:
    """Weights of the words that tell toxic documents apart, by word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def sentences(self, hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentences that hold a known word, and their probabilities."""
        if not len(self.words) or not len(hashes):
            return np.empty(0, int), np.empty(0)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        keys = np.unique(sentence[known] * np.int64(len(self.words)) + at[known])
        which, index = np.unique(keys // len(self.words), return_inverse=True)
        z = self.bias + np.bincount(index, weights=self.weights[keys % len(self.words)], minlength=len(which))
        return which, 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, text: str | bytes | None, least: float = 0.3) -> tuple[float, list[dict]]:
        """The document's probability and its sentences of ``least`` or more."""
        hashes, sentence, data, breaks = sentence_words(text)
        which, p = self.sentences(hashes, sentence)
        found = []
        for k, value in zip(which[p >= least], p[p >= least]):
            start = breaks[k - 1] + 1 if k else 0
            end = breaks[k] + 1 if k < len(breaks) else len(data)
            before = np.count_nonzero((data[:start] & 0xC0) != 0x80)
            found.append({"start": before, "end": before + np.count_nonzero((data[start:end] & 0xC0) != 0x80), "score": float(value)})
        return float(1 - (1 - self.leak) * np.prod(1 - p)), found


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, words: np.ndarray, seen: np.ndarray, toxic: np.ndarray, rounds: int = 200, rate: float = 0.05) -> ToxicityModel:
    """Fit on (word hashes, sentence numbers) of each document, for the sorted
    ``words``, which ``seen`` documents hold, ``toxic`` of them toxic ones."""
    if not len(documents) or not labels.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -30.0, 0.0)
    base = labels.mean()
    if not len(words):
        return ToxicityModel(words, np.empty(0), -30.0, float(base))
    keys = []
    for i, (hashes, sentence) in enumerate(documents):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        known = words[at] == hashes
        keys.append(np.unique(np.stack([np.full(known.sum(), i), sentence[known], at[known]]), axis=1))
    row, sentence, word = np.concatenate(keys, axis=1)
    bags, bag = np.unique(np.stack([row, sentence]), axis=1, return_inverse=True)
    bag, owner = bag.ravel(), bags[0]
    # Weights of the words, then the bias and the log-odds of the leak.  Each word
    # starts at its own log-odds; else the first words to explain a document
    # would leave nothing to learn for the others in it.
    odds = np.log((toxic + base) / (seen - toxic + 1 - base) * (1 - base) / base)
    model = np.concatenate([odds, [-5.0, np.log(base / 4 / (1 - base / 4))]])
    first, second = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(model[-2] + np.bincount(bag, weights=model[word], minlength=len(owner)), -30, 30)))
        leak = 1 / (1 + np.exp(-model[-1]))
        clean = (1 - leak) * np.exp(np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(labels)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(labels)
        slope = p * pull[owner]
        gradient = np.concatenate([np.bincount(word, weights=slope[bag], minlength=len(words)), [slope.sum(), leak * pull.sum()]])
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        model -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return ToxicityModel(words, model[:-2], float(model[-2]), float(1 / (1 + np.exp(-model[-1]))))


def _telling_words(sample: DataFrame, vocabulary: int, least_documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words whose presence in a document departs most from the labels'
    base rate, with the number of documents and of toxic ones that hold them.
    The rest can't move a sentence score."""

    def count(batches):
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = np.unique(sentence_words(text.as_buffer())[0]).view(np.int64)
                yield pa.record_batch([pa.array(words), pa.array(np.full(len(words), int(label)))], ["word", "toxic"])

    size = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    base = (size["toxic"] or 0) / max(1, size["n"])
    texts = sample.select("label", F.coalesce("text", F.lit("")).cast("binary"))
    counted = texts.mapInArrow(count, "word long, toxic long").groupBy("word").agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic"))
    excess = (F.col("toxic") - F.col("seen") * base) / F.sqrt(F.col("seen") * base * (1 - base) + 1)
    table = counted.where((F.col("seen") >= least_documents) & (excess > 2)).orderBy(excess.desc(), "word").limit(vocabulary).toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table.column("seen").to_numpy()[order], table.column("toxic").to_numpy()[order]


def learn_toxicity(sample: DataFrame, vocabulary: int = 2048, least_documents: int = 4) -> ToxicityModel:
    """Fit on a bounded ``sample`` with columns ``text`` and ``label`` (0 or 1),
    which is read three times.  Tasks count and split the texts; the driver gets
    the ``vocabulary`` and where its words stand."""
    words, seen, toxic = _telling_words(sample, vocabulary, least_documents)

    @F.arrow_udf("struct<hashes: binary, sentences: binary>")
    def split(texts: pa.Array) -> pa.Array:
        pairs = []
        for text in texts:
            hashes, sentence = sentence_words(text.as_buffer())[:2]
            known = np.isin(hashes, words)
            # A word counts once a sentence.
            pairs.append(np.unique(np.stack([hashes[known], sentence[known].astype(np.uint64)]), axis=1))
        return pa.StructArray.from_arrays(
            [pa.array([h.tobytes() for h, _ in pairs], pa.binary()), pa.array([s.astype(np.int32).tobytes() for _, s in pairs], pa.binary())],
            ["hashes", "sentences"],
        )

    rows = sample.select("doc_id", "label", split(F.coalesce("text", F.lit("")).cast("binary")).alias("x"))
    table = rows.select("doc_id", "label", "x.hashes", "x.sentences").toArrow().sort_by("doc_id")
    documents = [
        (np.frombuffer(h.as_buffer(), np.uint64), np.frombuffer(s.as_buffer(), np.int32).astype(np.int64))
        for h, s in zip(table.column("hashes"), table.column("sentences"))
    ]
    return fit(documents, table.column("label").to_numpy(), words, seen, toxic)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct with the document's ``score`` and its offending ``sentences``."""

    @F.arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(t.as_buffer()) for t in texts]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([x for _, x in found], kind)], ["score", "sentences"])

    return score(F.coalesce(text, F.lit("")).cast("binary"))
