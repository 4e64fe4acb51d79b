"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, accepted: Column, limit: int, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Texts with their 0/1 label, as columns ``text`` and ``label``, and the
    columns named in ``metadata``.

    At most ``limit`` labelled documents are taken, in the order of a hash of
    their id, so a rerun takes the same ones.  ``accepted`` is a condition on
    ``doc_id``.  Only the ids and labels of the sample are broadcast, which
    ``limit`` bounds; the texts are not shuffled.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & accepted)
        .groupBy("doc_id").agg(F.max(F.col(label)).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *metadata)
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", *metadata)
