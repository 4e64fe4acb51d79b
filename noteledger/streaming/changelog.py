"""An upsert-by-key table built from streaming updates (merge on read).

Each micro-batch of an update-mode streaming aggregation carries the new
absolute value of every key it touched.  The batch is written to its own
folder ``batch_id=<n>`` with a static overwrite, so a batch replayed after a
failure rewrites the same folder and nothing is counted twice.  The current
table is the newest row per key: one aggregation with map-side combination.

Compaction bounds what a reader scans: every ``compact_every`` batches the
current rows are written as a snapshot ``_snapshots/upto=<n>``, and readers
take the newest committed snapshot plus the batches after it.  A snapshot
counts once ``_committed`` names it, which happens after its last file is
written; a half-written one is ignored and written anew.  A snapshot is built
from older ones only, and a committed one is never rewritten.  Batches up to a
committed snapshot can be expired by retention outside this library.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOTS = "_snapshots"
COMMITTED = "_committed"


def _latest_snapshot(spark: SparkSession, location: str) -> int | None:
    try:
        committed = spark.read.schema("upto bigint").parquet(os.path.join(location, COMMITTED))
    except AnalysisException:
        return None  # never compacted
    return committed.select(F.max("upto")).first()[0]


def current_rows(spark: SparkSession, location: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key: the latest snapshot merged with later batches."""
    upto = _latest_snapshot(spark, location)
    try:
        changes = spark.read.schema(f"{schema}, batch_id bigint").parquet(location)
    except AnalysisException:
        changes = None  # nothing written after the snapshot folder was created
    if upto is not None:
        snap = spark.read.schema(schema).parquet(os.path.join(location, SNAPSHOTS, f"upto={upto}"))
        snap = snap.withColumn("batch_id", F.lit(upto).cast("bigint"))
        later = changes.where(F.col("batch_id") > upto) if changes is not None else None
        changes = snap if later is None else snap.unionByName(later)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def compact(spark: SparkSession, location: str, keys: Sequence[str], schema: str, upto: int) -> None:
    """Write the current rows as of batch ``upto`` as a snapshot, then commit it
    (nothing happens if it, or a newer one, is committed already)."""
    latest = _latest_snapshot(spark, location)
    if latest is not None and latest >= upto:
        return
    cur = current_rows(spark, location, keys, schema)
    cur.write.mode("overwrite").parquet(os.path.join(location, SNAPSHOTS, f"upto={upto}"))
    spark.range(upto, upto + 1, 1, 1).toDF("upto").write.mode("append").parquet(os.path.join(location, COMMITTED))


def batch_writer(location: str, keys: Sequence[str] | None = None, schema: str | None = None, compact_every: int | None = None):
    """A ``foreachBatch`` function appending each micro-batch idempotently and
    compacting every ``compact_every`` batches (when keys and schema are given)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(location, f"batch_id={batch_id}"))
        if compact_every and keys and schema and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, location, keys, schema, batch_id)

    return write
