"""Language identification by inferring each text's mixture of languages.

A text is modelled as a mixture of the learned languages, each a distribution
over hashed byte trigrams.  Expectation-maximisation estimates the share of
each language in the text.  Languages enter the mixture one at a time and stay
only if they raise the log-likelihood by more than a penalty, so a stray
foreign line doesn't add a language to a short text.

Defined results: a null text or one without a letter is ``und`` with score 0
and an empty mixture, and so is every text if nothing could be learned.  Ties
go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.llm.words import IS_WORD, LOWER, as_bytes

BUCKETS = 1 << 14
UNDETERMINED = "und"
RESULT = "struct<lang_pred: string, score: double, languages: array<string>, shares: array<double>>"
_LETTERS = np.where(IS_WORD & ~((np.arange(256) >= 48) & (np.arange(256) <= 57)), LOWER, 32).astype(np.uint32)


def trigram_counts(text: str | bytes | None) -> np.ndarray:
    """Counts of the text's hashed trigrams; digits and signs act as blanks and
    trigrams with two blanks in a row are left out."""
    data = as_bytes(text)
    codes = np.full(len(data) + 2, 32, np.uint32)
    codes[1:-1] = _LETTERS[data]
    blank = codes == 32
    pair = blank[:-1] & blank[1:]
    keys = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[~(pair[:-1] | pair[1:])]
    return np.bincount((keys * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Trigram probabilities, one column for each language.  Its size is the
    number of languages times ``BUCKETS``, whatever the size of the corpus."""

    languages: list[str]
    probabilities: np.ndarray
    penalty: float = 3.0

    def mixture(self, counts: np.ndarray) -> dict[str, float]:
        """The languages of a text with their shares, largest first."""
        seen = np.flatnonzero(counts)
        if not self.languages or not len(seen):
            return {}
        n, p = counts[seen].astype(float), self.probabilities[seen]
        least = self.penalty * np.log1p(n.sum())
        chosen = [int(np.argmax(n @ np.log(p)))]
        shares, best = np.ones(1), float(n @ np.log(p[:, chosen[0]]))
        while len(chosen) < len(self.languages):
            # The likelihood is concave in the shares, so this slope bounds
            # what any further language can gain.
            slope = (n / (p[:, chosen] @ shares)) @ p - n.sum()
            slope[chosen] = -np.inf
            k = int(np.argmax(slope))
            if slope[k] <= least:
                break
            wider, gained = expectation_maximisation(p[:, [*chosen, k]], n)
            if gained - best <= least:
                break
            chosen, shares, best = [*chosen, k], wider, gained
        order = sorted(range(len(chosen)), key=lambda i: (-shares[i], chosen[i]))
        return {self.languages[chosen[i]]: float(shares[i]) for i in order}


def expectation_maximisation(p: np.ndarray, n: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Mixture shares that maximise the likelihood of counts ``n`` under the
    component probabilities ``p``, and that log-likelihood."""
    shares = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(rounds):
        before = shares
        shares = shares * ((n / (p @ shares)) @ p) / n.sum()
        if np.abs(shares - before).max() < 1e-4:
            break
    return shares, float(n @ np.log(p @ shares))


def learn_languages(documents: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams over every document that has a text and a ``lang``.

    Each task counts its own rows, so at most languages x ``BUCKETS`` rows
    leave a task and reach the driver.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                totals[lang] += trigram_counts(text.as_buffer())
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"])

    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    table = (
        labelled.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    langs = table.column("lang").to_pylist()
    languages = sorted(set(langs))
    at = {x: i for i, x in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[table.column("bucket").to_numpy(), np.array([at[x] for x in langs], int)] += table.column("n").to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct with the main language (``lang_pred``), its share of the text
    (``score``) and the whole mixture (``languages``, ``shares``)."""

    @F.arrow_udf(RESULT)
    def infer(texts: pa.Array) -> pa.Array:
        found = [model.mixture(trigram_counts(x.as_buffer())) for x in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([next(iter(x), UNDETERMINED) for x in found], pa.string()),
                pa.array([min(1.0, next(iter(x.values()), 0.0)) for x in found], pa.float64()),
                pa.array([list(x) for x in found], pa.list_(pa.string())),
                pa.array([list(x.values()) for x in found], pa.list_(pa.float64())),
            ],
            ["lang_pred", "score", "languages", "shares"],
        )

    # A text without letters has no trigram, hence no language.
    lettered = F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), text).otherwise("")
    return infer(lettered.cast("binary"))
