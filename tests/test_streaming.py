"""Streaming jobs: the final tables equal the batch answer whatever the
arrival order and batch split, and a restart neither loses nor double counts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from noteledger.sources.tables import Tables
from noteledger.streaming import status
from tests.conftest import data_dir, row_bag


def land(df, folder: str, n_files: int) -> None:
    df.repartition(n_files).write.mode("append").parquet(folder)


def expected_status(h):
    best = h.groupBy("ClientDocGUID").agg(
        F.max(F.struct("HistoryDtm", "CreatedWhen", "GUID", "DocumentStatusType")).alias("b"),
        F.count_distinct("GUID").alias("n_changes"),
    )
    return best.select("ClientDocGUID", F.col("b.HistoryDtm"), F.col("b.DocumentStatusType"), "n_changes")


def test_status_stream_with_restart_and_repeats(spark):
    h = Tables(spark, data_dir("odd")).document_history
    base = tempfile.mkdtemp(prefix="noteledger-stream-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "ckpt"))
    late, early = h.where(F.col("HistoryDtm") >= "2026-02-01"), h.where(F.col("HistoryDtm") < "2026-02-01")
    land(late, landing, 3)  # later changes arrive first
    status.start_status_stream(spark, landing, table, ckpt, max_files_per_trigger=1, compact_every=2).awaitTermination()
    land(early, landing, 3)
    land(late.limit(50), landing, 1)  # a repeated delivery
    status.start_status_stream(spark, landing, table, ckpt, max_files_per_trigger=2, compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(table, "_snapshots"))
    got = status.current_note_status(spark, table).select(
        "ClientDocGUID", "last_change", "status", "n_changes").collect()
    assert row_bag(got) == row_bag(expected_status(h).collect())


def test_daily_activity_stream_counts(spark):
    h = Tables(spark, data_dir("sf0.01")).document_history
    base = tempfile.mkdtemp(prefix="noteledger-stream-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "ckpt"))
    land(h, landing, 4)
    status.start_daily_activity_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    status.start_daily_activity_stream(spark, landing, table, ckpt).awaitTermination()  # restart, nothing new
    day = F.to_date("HistoryDtm")
    late = F.col("CreatedWhen") >= F.date_add(day, 1).cast("timestamp_ntz")
    expected = h.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)), F.count_distinct("GUID"), F.count_distinct("ClientDocGUID"),
        F.count_distinct(F.when(late, F.col("GUID"))),
    ).collect()
    assert row_bag(status.daily_activity(spark, table).collect()) == row_bag(expected)
