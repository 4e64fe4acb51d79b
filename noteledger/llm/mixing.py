"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of documents in a repeatable random order.  A document
finishes at the virtual time ``words served so far in its source / target of
its source``, so at any time each source has served the same part of its
target.  Sorting by finish time interleaves the sources; the mix ends at time
1, when the words served equal the total budget.  A source whose target exceeds
its size starts over, up to ``repeats`` times.  The document that the end cuts
through is taken in part.

Running sums use a two-level scheme, so a source that holds most documents is
spread over many tasks.  Defined results: null texts and texts without words
have size 0 and take nothing; documents with a null source form a source of
their own, the last; repeated rows count each by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def take_words(text: Column, words: Column) -> Column:
    """The first words of a text, with single blanks between them."""
    return F.array_join(F.slice(F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " "), 1, words.cast("int")), " ")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, repeats: int = 2) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    The sources in code point order, null last, take the ``weights`` in turn
    and share ``budget`` times the words of all.  No target exceeds ``repeats``
    times its source's size; what is above is shared out again by weight.
    ``sizes`` has one row per source and is read once per sharing.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    most = F.col("source_size") * repeats
    level, capped = 0.0, -1
    while True:
        full = most < F.lit(level) * F.col("weight")
        row = weighted.agg(
            F.sum("source_size").alias("all"), F.coalesce(F.sum(F.when(full, most)), F.lit(0)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count_if(full).alias("n"),
        ).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], max(0.0, (budget * (row["all"] or 0) - row["fixed"]) / row["open"])
    return weighted.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight"))).drop("weight")


def mix_sources(documents: DataFrame, size: Column, stage: Callable[[DataFrame], DataFrame], carry: list[str], repeats: int = 2, rows_per_task: int = 1_000_000, ordered: bool = True, **sharing) -> DataFrame:
    """Queue the documents: one row each, in the order of the mix (if ``ordered``).

    Columns: ``document`` (a struct of the columns in ``carry``), ``size``,
    ``source_size``, ``target``, ``taken`` (words the mix takes, repeats
    counted) and ``finish`` (virtual time at which its first pass ends).
    ``stage`` writes a table and reads it back.
    """
    order = F.xxhash64(F.lit(1), *carry[:1])
    rows = documents.select(F.struct(*carry).alias("document"), "source", size.alias("size"), order.alias("order"))
    narrow = documents.select("source", size.alias("size"), order.alias("order"))
    # A part holds documents of one source whose hashes lie in one range.
    fine = stage(narrow.groupBy("source", F.shiftrightunsigned("order", 48).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    count = fine.agg(F.sum("n")).first()[0] or 0
    parts = min(1 << 16, max(256, count // rows_per_task))
    part = (F.col("range") * parts / (1 << 16)).cast("int")
    by_part = fine.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
    sources = stage(source_targets(stage(fine.groupBy("source").agg(F.sum("size").alias("source_size"))), repeats=repeats, **sharing))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    known = sources.withColumnRenamed("source", "of")
    offsets = offsets.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    rows = rows.withColumn("range", F.shiftrightunsigned("order", 48)).withColumn("part", part).drop("range")
    offsets = offsets.withColumnsRenamed({"source": "of", "part": "of_part"})
    joined = rows.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    within = Window.partitionBy("source", "part").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = joined.withColumn("end", F.col("offset") + F.sum("size").over(within))
    start = F.col("end") - F.col("size")
    taken = sum(
        (F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start - F.col("source_size") * k)) for k in range(repeats)), F.lit(0)
    )
    finish = F.when(F.col("target") > 0, F.col("end") / F.col("target")).otherwise(0.0)
    queued = served.select("document", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish"))
    return queued.orderBy("finish", "document") if ordered else queued
