"""Coding reports, corrections of late changes and runs for a chosen window."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from noteledger import jobs
from noteledger.config import RunDays
from noteledger.functions.clock import RunClock, clock_for
from noteledger.plans import activity, coding, extract
from noteledger.sources.tables import Tables, schema_of
from tests.conftest import assert_same_bag, data_dir, row_bag


def fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="noteledger-coding-"), "out")


def test_changes_after_coding(spark):
    def at(day, hour=0):
        return datetime(2026, 2, day, hour)

    log = [  # change, note, time, written, status
        (1, 10, at(1), at(1), 5), (2, 10, at(5), at(5), 7), (2, 10, at(5), at(5), 7), (3, 10, at(5), None, 6),
        (4, 11, at(4), at(4), 42), (5, 12, at(1), at(1), 7), (6, 13, at(9), at(9), 7), (7, 14, at(9), at(9), 7),
    ]
    t = Tables(spark, "")
    t = t.with_table("document_history", spark.createDataFrame(
        [(g, 1, n, 9, h, c, 0, s) for g, n, h, c, s in log], schema_of("document_history")))
    t = t.with_table("client_document", spark.createDataFrame(
        [(n, 1, 1, v, 1, 1, "n", at(1), None, 0, canceled, 1) for n, v, canceled in [(10, 100, 0), (11, 100, 0), (12, 100, 0), (13, 101, 0), (14, 100, 1)]],
        schema_of("client_document")))
    t = t.with_table("client_visit", spark.createDataFrame(
        [(v, 1, 1, "V", "M", None, 99, "DSC", at(1), None) for v in (100, 101)], schema_of("client_visit")))
    t = t.with_table("coding_event", spark.createDataFrame(
        [(100, at(2)), (100, at(3)), (100, at(3)), (100, None), (101, None), (100, datetime(2027, 1, 1))], schema_of("coding_event")))
    got = coding.changes_after_coding(t, clock_for(datetime(2026, 3, 2, 6))).collect()
    assert_same_bag(got, [
        (10, 100, at(3), 2, "Incomplete", "Final"),
        (11, 100, at(3), 1, None, "Check SCM"),
    ])


def test_corrections_make_the_published_days_complete(spark):
    t, runs = Tables(spark, data_dir("sf0.01")), RunDays(date(2026, 2, 9), date(2026, 2, 12))
    clock, table = RunClock(runs), fresh_dir()
    complete = extract.extract_backfill(t, clock)
    published = extract.extract_backfill(coding.known_by_run(t, clock), clock)
    corrections = coding.late_change_corrections(published, complete).persist()
    assert {r["correction"] for r in corrections.collect()} == {"missed", "changed"}
    jobs.load_extract_days(published, table, runs.days())
    expected = row_bag(complete.collect())
    for _ in range(2):
        jobs.apply_corrections(corrections, table)
        assert row_bag(jobs.read_extract_days(spark, table).collect()) == expected


def test_only_notes_with_late_changes_are_computed_again(spark, monkeypatch):
    folder, runs = data_dir("sf0.01"), RunDays(date(2026, 2, 9), date(2026, 2, 12))
    t, clock, computed, backfill = Tables(spark, folder), RunClock(runs), [], extract.extract_backfill
    published, complete = backfill(coding.known_by_run(t, clock), clock), backfill(t, clock)
    expected = coding.late_change_corrections(published, complete).select(*extract.EXTRACT_COLUMNS, "run_day", "correction").collect()
    late = t.document_history.where(F.col("CreatedWhen") > F.to_date("HistoryDtm") + F.expr("interval 30 hours"))

    def counted(tables, *args):
        computed.append(tables.document_history.join(late, "ClientDocGUID", "left_anti").count())
        return backfill(tables, *args)

    monkeypatch.setattr(extract, "extract_backfill", counted)
    assert_same_bag(jobs.late_change_corrections(spark, folder, runs.first_day, runs.last_day).collect(), expected)
    assert computed[-1] == 0
    corrected = jobs.read_extract_days(spark, jobs._work(spark, "corrected_extract", folder), runs.days())
    assert_same_bag(corrected.collect(), complete.collect())


def test_loading_a_day_again_replaces_what_it_held(spark):
    rows = [(1, date(2026, 1, 1)), (1, date(2026, 1, 2)), (2, date(2026, 1, 2))]
    notes = spark.createDataFrame(rows, "DocumentGUID bigint, run_day date")
    notes = notes.select(*[
        F.col(f.name) if f.name == "DocumentGUID" else F.lit(None).cast(f.dataType).alias(f.name) for f in jobs.extract_schema()
    ], "run_day")
    table = fresh_dir()
    for day in (date(2026, 1, 2), date(2026, 1, 1)):
        jobs.load_extract_days(notes.where(F.col("run_day") == F.lit(day)), table, [day])

    def newest():
        found = coding.newest_per_note(jobs.read_extract_days(spark, table))
        return sorted(tuple(r) for r in found.select("DocumentGUID", "run_day", "n_days").collect())

    assert newest() == [(1, date(2026, 1, 2), 2), (2, date(2026, 1, 2), 1)]
    jobs.load_extract_days(notes.limit(0), table, [date(2026, 1, 2)])
    assert newest() == [(1, date(2026, 1, 1), 1)]


def test_both_result_sets_of_a_window(spark):
    t, out = Tables(spark, data_dir("sf0.01")), fresh_dir()
    clock = clock_for(datetime(2026, 2, 21, 6))
    first, second = (spark.read.parquet(p) for p in jobs.publish_report(t, out, datetime(2026, 2, 21, 6)))
    assert_same_bag(first.collect(), activity.document_activity(t, clock).collect())
    assert_same_bag(second.collect(), extract.daily_note_extract(t, clock).collect())
    window = datetime(2026, 2, 20, 1, 47), datetime(2026, 2, 20, 17, 49, 59, 997000)
    narrow, rows = (spark.read.parquet(p) for p in jobs.publish_report(t, fresh_dir(), datetime(2026, 2, 21, 6), window))
    assert 0 < narrow.count() < first.count()
    assert rows.select("FromDate", "ToDate").distinct().collect() == [window]
    assert rows.join(narrow, "DocumentGUID", "left_anti").isEmpty()
    with pytest.raises(ValueError):
        RunDays.for_as_of(None, window[::-1])
