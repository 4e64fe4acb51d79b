"""Corpus queries: ``name(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package, with production settings, to the
whole of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteledger.llm.contamination import contaminated_documents
from noteledger.llm.language import identify_language, learn_languages
from noteledger.llm.licenses import document_notices, phrase_places
from noteledger.llm.mixing import mix_sources, word_count
from noteledger.llm.near_duplicates import near_duplicate_classes
from noteledger.llm.near_vectors import near_vector_components
from noteledger.llm.page_text import extract_main_text
from noteledger.llm.phrases import collocations
from noteledger.llm.quality import learn_quality, quality_score
from noteledger.llm.samples import fold, labelled_sample
from noteledger.llm.secrets import learn_randomness, secret_spans
from noteledger.llm.toxicity import learn_toxicity, toxicity
from noteledger.sources.sinks import checkpoint_stage
from noteledger.sources.tables import table_path

#: Most labelled documents that a classifier is fitted on.
QUALITY_SAMPLE = 6_000
TOXICITY_SAMPLE = 10_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and the mixture it was read from."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from ``labels.quality``.  The stated
    length of a text, which may differ from its own, is metadata."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_quality(labelled_sample(documents, labels, "quality", ~held_out, QUALITY_SAMPLE, ("n_chars",)), [F.col("n_chars")])
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model, [F.col("n_chars")]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from ``labels.toxic``, with its
    offending sentences."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    sample = checkpoint_stage(spark)(labelled_sample(documents, labels, "toxic", ~held_out, TOXICITY_SAMPLE))
    model = learn_toxicity(sample)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.sentences"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: pattern matches and random-looking strings."""
    documents = _table(spark, tables_dir, "documents")
    model = learn_randomness(documents)
    spans = documents.select("doc_id", secret_spans(F.col("text"), model).alias("found"))

    def joined(found):
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(joined(F.filter("found", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    notices = document_notices(documents).groupBy("doc_id").agg(F.collect_set("label").alias("noticed"), F.max("containment").alias("containment"))
    places = documents.select("doc_id", phrase_places(F.col("text")).alias("x")).select("doc_id", "x.*")
    found = places.join(notices.withColumnRenamed("doc_id", "noticed_id"), F.col("doc_id") == F.col("noticed_id"), "left")
    every = F.array_union("labels", F.coalesce("noticed", F.array().cast("array<string>")))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("labels", ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    documents = _table(spark, tables_dir, "documents")
    mixed = mix_sources(documents, word_count(F.col("text")), checkpoint_stage(spark), ["doc_id"])
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", "finish")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"), checkpoint_stage(spark))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates of every vector."""
    return near_vector_components(_table(spark, tables_dir, "embeddings"), checkpoint_stage(spark))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents contain, whole or slightly edited."""
    return contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(_table(spark, tables_dir, "documents"), checkpoint_stage(spark))
