"""Prepare a document corpus for training: five stages, each applied to all
that its predecessor kept.

``run(spark, tables_dir)`` reads ``documents.parquet`` there and returns the
training mix.  Between stages the documents are written to the shared work
folder (``spark.checkpoint.dir``) and read back, so a lost executor never costs
more than one stage.  At the end only the mix stays there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteledger.llm.contamination import contaminated_documents
from noteledger.llm.language import UNDETERMINED, identify_language, learn_languages
from noteledger.llm.mixing import mix_sources, take_words, word_count
from noteledger.llm.near_duplicates import near_duplicate_classes
from noteledger.llm.secrets import learn_randomness, redact_secrets
from noteledger.sources.sinks import checkpoint_stage, temporary_stages
from noteledger.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, and those
    of which no language makes up half."""
    found = identify_language(F.col("text"), learn_languages(docs))
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class.  Rows are told apart by
    id and text, so ids may be missing or repeated."""
    key, digest = F.xxhash64("doc_id", "text"), F.md5(F.coalesce("text", F.lit("")))
    classes = near_duplicate_classes(docs.select(key.alias("doc_id"), "text"), checkpoint_stage(spark))
    dropped = classes.where("not kept").select(F.col("doc_id").alias("dropped_key"), F.col("text_md5").alias("dropped_text"))
    kept = docs.join(dropped, (key == F.col("dropped_key")) & (digest == F.col("dropped_text")), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, by id and text."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.md5("text"))
    leaks = contaminated_documents(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak_key")).distinct()
    return docs.join(leaks, key == F.col("leak_key"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    masked = docs.withColumn("text", redact_secrets(F.col("text"), learn_randomness(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as the mix takes it, in the
    order of the mix.  ``words`` is what a row adds; the document that the end
    of its source's target cuts through is cut there.  Columns of the documents
    that have the names of results are replaced."""
    columns = [c for c in docs.columns if c.lower() not in ("mix_words", "mix_position")]
    mixed = mix_sources(docs, word_count(F.col("text")), checkpoint_stage(spark), columns, ordered=False)
    whole = F.floor(F.col("taken") / F.col("size"))
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)).alias("pass")
    rows = mixed.where("taken > 0").select("document", "size", "taken", whole.alias("whole"), "finish", "source_size", "target", passes)
    words = F.when(F.col("pass") < F.col("whole"), F.col("size")).otherwise(F.col("taken") - F.col("whole") * F.col("size"))
    text = F.when(words < F.col("size"), take_words(F.col("document.text"), words)).otherwise(F.col("document.text"))
    position = F.col("finish") + F.col("pass") * F.col("source_size") / F.col("target")
    return rows.select(
        *[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in columns],
        words.alias("mix_words"), position.alias("mix_position"),
    ).orderBy("mix_position", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    mix = checkpoint_stage(spark)
    with temporary_stages(spark):
        between = checkpoint_stage(spark)
        for name, function in STAGES:
            with temporary_stages(spark):
                docs = (mix if name == STAGES[-1][0] else between)(function(spark, docs, tables_dir))
    return docs
