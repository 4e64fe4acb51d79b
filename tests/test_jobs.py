"""Publishing jobs: idempotent writes, resumable backfill, upsert laws."""

from __future__ import annotations

import os
import tempfile
from datetime import date, timedelta

import pytest

from pyspark.sql import functions as F

from noteledger import jobs
from noteledger.config import RunDays
from noteledger.functions.clock import RunClock, clock_for
from noteledger.plans import extract, history
from noteledger.sources.sinks import checkpoint_stage, temporary_stages, workspace_dir
from noteledger.sources.tables import Tables
from tests.conftest import assert_same_bag, data_dir, row_bag


def fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="noteledger-job-"), "out")


@pytest.mark.parametrize("folder,first", [("sf0.01", date(2026, 2, 26)), ("odd", date(2026, 1, 30))])
def test_range_plan_equals_each_daily_run(spark, folder, first):
    t = Tables(spark, data_dir(folder))
    days = RunDays(first, first + timedelta(days=3))
    together = extract.extract_backfill(t, RunClock(days)).collect()
    one_by_one = []
    for d in days.days():
        clock = clock_for(days.as_of_for(d))
        one_by_one += [tuple(r) + (d,) for r in extract.daily_note_extract(t, clock).collect()]
    assert_same_bag(together, one_by_one)
    assert len(together) > 0


def test_backfill_resumes_and_recomputes(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = fresh_dir()
    full = RunDays(date(2026, 2, 27), date(2026, 3, 1))
    assert jobs.run_extract_backfill(t, out, RunDays(date(2026, 2, 27), date(2026, 2, 28))) == [
        date(2026, 2, 27), date(2026, 2, 28)]
    # A rerun over the full range computes only the missing day.
    assert jobs.run_extract_backfill(t, out, full, chunk_days=1) == [date(2026, 3, 1)]
    assert jobs.run_extract_backfill(t, out, full) == []
    first = row_bag(jobs.read_backfill(spark, out, full).collect())
    assert jobs.run_extract_backfill(t, out, full, recompute=True) == full.days()
    assert row_bag(jobs.read_backfill(spark, out, full).collect()) == first
    expected = extract.extract_backfill(t, RunClock(full)).collect()
    assert first == row_bag(expected)


def test_finished_jobs_leave_no_intermediates(spark):
    t, staged = Tables(spark, data_dir("sf0.001")), workspace_dir(spark, "_staged")
    before = set(os.listdir(staged)) if os.path.exists(staged) else set()
    jobs.publish_daily_extract(t, fresh_dir())
    jobs.publish_report(t, fresh_dir())
    jobs.run_extract_backfill(t, fresh_dir(), RunDays(date(2026, 3, 1), date(2026, 3, 1)))
    assert set(os.listdir(staged)) == before
    with pytest.raises(ValueError), temporary_stages(spark):
        kept_inside = checkpoint_stage(spark)(spark.range(3))
        assert kept_inside.count() == 3
        raise ValueError
    assert set(os.listdir(staged)) == before
    assert checkpoint_stage(spark)(spark.range(3)).count() == 3 and len(os.listdir(staged)) == len(before) + 1


def test_recomputed_empty_day_replaces_old_rows(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = fresh_dir()
    day = RunDays(date(2026, 3, 1), date(2026, 3, 1))
    jobs.run_extract_backfill(t, out, day)
    assert jobs.read_backfill(spark, out, day).count() > 0
    empty_history = t.document_history.where(F.lit(False))
    jobs.run_extract_backfill(t.with_table("document_history", empty_history), out, day, recompute=True)
    assert jobs.read_backfill(spark, out, day).count() == 0


def test_daily_publish_replaces_the_day_also_when_empty(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = fresh_dir()
    jobs.publish_daily_extract(t, out)
    day = RunDays.for_as_of().first_day
    n = jobs.read_daily_extract(spark, out, day).count()
    jobs.publish_daily_extract(t, out)
    assert jobs.read_daily_extract(spark, out, day).count() == n > 0
    empty = t.with_table("document_history", t.document_history.where(F.lit(False)))
    jobs.publish_daily_extract(empty, out)
    assert jobs.read_daily_extract(spark, out, day).count() == 0


def test_upsert_is_order_and_split_independent_and_idempotent(spark):
    t = Tables(spark, data_dir("sf0.01"))
    h = t.document_history
    expected = row_bag(history.reduce_to_current(h).collect())
    parts = [h.where(F.pmod(F.col("GUID") + F.col("ClientDocGUID"), F.lit(3)) == i) for i in range(3)]
    forward, backward = fresh_dir(), fresh_dir()
    for p in parts:
        history.upsert_history(spark, forward, p)
    for p in reversed(parts):
        history.upsert_history(spark, backward, p)
    history.upsert_history(spark, backward, parts[1])
    assert row_bag(history.read_current_history(spark, forward).collect()) == expected
    assert row_bag(history.read_current_history(spark, backward).collect()) == expected


def test_upsert_moves_a_resent_change_to_its_new_day(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = fresh_dir()
    h = t.document_history.where(F.to_date("HistoryDtm") == F.lit("2026-02-01").cast("date"))
    history.upsert_history(spark, out, h)
    one = h.orderBy("GUID").limit(1)
    resent = one.select(
        "GUID", "ClientGUID", "ClientDocGUID", "UserGUID",
        (F.col("HistoryDtm") + F.expr("INTERVAL 3 DAYS")).alias("HistoryDtm"),
        F.lit("2027-01-01 00:00:00").cast("timestamp_ntz").alias("CreatedWhen"),
        "ArcType", "DocumentStatusType")
    history.upsert_history(spark, out, resent)
    merged = history.read_current_history(spark, out)
    guid = one.first()["GUID"]
    rows = merged.where(F.col("GUID") == guid).collect()
    assert len(rows) == 1 and rows[0]["CreatedWhen"].year == 2027
    assert merged.count() == h.select("GUID").distinct().count()


def test_day_layout_rewrites_only_given_days(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = fresh_dir()
    h = t.document_history
    history.write_history_by_day(h, out)
    laid = history.read_history_by_day(spark, out)
    assert laid.count() == h.count()
    one_day = h.where(F.to_date("HistoryDtm") == F.lit("2026-02-01").cast("date"))
    history.write_history_by_day(one_day.limit(3), out)
    again = history.read_history_by_day(spark, out)
    assert again.where(F.col("day") == F.lit("2026-02-01").cast("date")).count() == 3
    assert again.where(F.col("day") != F.lit("2026-02-01").cast("date")).count() == h.count() - one_day.count()


def test_validation_splits_clean_and_quarantine(spark):
    t = Tables(spark, data_dir("odd"))
    out = fresh_dir()
    history.write_validated_history(history.history_load_validation(t), out)
    clean = history.read_clean_history(spark, out)
    quarantine = history.read_quarantine(spark, out)
    assert clean.count() + quarantine.count() == t.document_history.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {
        "orphan_note", "patient_mismatch", "arc_mismatch", "status_unknown", "created_missing"}
    assert row_bag(clean.collect()) == row_bag(
        history.history_load_validation(t).where("accepted").select(*history.HISTORY_COLUMNS).collect())
