"""Plan checks: no Cartesian products, no Python evaluation, the change-log
window reaches the Parquet scan, and scans read only needed columns."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from noteledger.functions.clock import clock_for, day_range
from noteledger.plans import activity, extract, history, reports
from noteledger.sources.sinks import checkpoint_stage
from noteledger.sources.tables import Tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    """The formatted physical plan, with untruncated scan metadata."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_extract_plan_has_no_cartesian_or_python(t):
    text = plan_text(extract.daily_note_extract(t, clock_for()))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_history_window_is_pushed_to_the_scan(t):
    text = plan_text(activity.document_activity(t, clock_for()))
    assert "GreaterThanOrEqual(HistoryDtm,2026-03-01T00:00)" in text
    assert "LessThanOrEqual(HistoryDtm,2026-03-01T23:59:59)" in text


def test_history_report_reads_only_needed_columns(t):
    text = plan_text(history.notes_changed_in_window(t, clock_for()))
    assert "ReadSchema: struct<ClientDocGUID:bigint,UserGUID:bigint,HistoryDtm:timestamp_ntz>" in text


def test_day_layout_prunes_folders_and_gives_same_extract(spark, t, tmp_path):
    out = str(tmp_path / "history_by_day")
    history.write_history_by_day(t.document_history, out)
    by_day = t.with_table("document_history", history.read_history_by_day(spark, out))
    df = activity.document_activity(by_day, clock_for())
    assert "PartitionFilters: [isnotnull(day" in plan_text(df)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, activity.document_activity(t, clock_for()).collect()))


def _physical_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _trims_before_shuffle(lines: list[str]) -> bool:
    """A partial window group limit sits just under the exchange that feeds
    the final one (past its sort), so each map task keeps only the top rows
    of a key."""
    for i, line in enumerate(lines):
        if "WindowGroupLimit" in line and line.rstrip().endswith("Final"):
            below = lines[i + 1:i + 4]
            return any("Exchange hashpartitioning" in b for b in below) and any(
                "WindowGroupLimit" in b and b.rstrip().endswith("Partial") for b in below
            )
    return False


def test_latest_rows_are_trimmed_before_the_shuffle(t):
    # A note with a large share of a day's changes must not reach one task
    # whole: both latest-row reports cut each key to its top rows map-side.
    assert _trims_before_shuffle(_physical_lines(activity.latest_note_status(t, clock_for())))
    assert _trims_before_shuffle(_physical_lines(history.yesterday_last_status(t, clock_for())))


def test_extract_reads_observations_once(t):
    # The staged latest rows carry their real size, so the observation table
    # is scanned once and never re-scanned to build runtime filters.
    df = extract.daily_note_extract(t, clock_for(), checkpoint_stage(t.spark))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("observation_param.parquet") == 1
    assert "bloom_filter_agg(xxhash64(o_" not in text


def test_extract_of_a_range_never_shuffles_whole_rows(spark, t):
    # Larger tables than these can't be broadcast, so each join shuffles.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(extract.extract_backfill(t, day_range(date(2026, 2, 9), date(2026, 2, 12)), checkpoint_stage(spark)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert shuffled and not [columns for columns in shuffled if "Signed_Date" in columns and "Patient_Name" in columns]


@pytest.mark.parametrize("report, scans", [
    (reports.attending_cosign_latency, {"client_document": 1, "document_history": 1}),
    (reports.resident_cosign_sla, {"client_document": 1, "document_history": 1}),
    (reports.observation_coverage_by_note_type, {"observation_param": 1}),
])
def test_note_reports_read_large_tables_once(t, report, scans):
    text = report(t, clock_for())._jdf.queryExecution().executedPlan().toString()
    assert {name: text.count(f"{name}.parquet") for name in scans} == scans


def test_longer_change_logs_give_daily_activity_more_tasks(t):
    log = t.document_history.limit(5000).union(t.document_history.limit(10)).localCheckpoint()
    log = log.withColumns({c: F.when(F.col("GUID") % 7 != i, F.col(c)) for i, c in enumerate(["UserGUID", "HistoryDtm", "ClientDocGUID", "ClientGUID"])})
    found = history.provider_daily_activity(t.with_table("document_history", log), per_task=1000)
    for item in ("ClientDocGUID", "ClientGUID"):
        assert re.search(rf"hashpartitioning\(UserGUID#\w+, day#\w+, {item}#\w+, 6\)", "\n".join(_physical_lines(found)))
    whole = log.groupBy("UserGUID", F.to_date("HistoryDtm").alias("day")).agg(
        F.count("*"), F.count_distinct("ClientDocGUID"), F.count_distinct("ClientGUID"), F.min("HistoryDtm"), F.max("HistoryDtm")
    )
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, whole.collect())))
