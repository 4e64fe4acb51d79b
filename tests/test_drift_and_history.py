"""Causes of rerun differences, the roster over time, and lasting tables that
follow their source."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from noteledger import jobs
from noteledger.config import RunDays
from noteledger.functions.clock import RunClock, clock_for
from noteledger.plans import drift, extract, history, roster
from noteledger.sources.sinks import checkpoint_stage
from noteledger.sources.tables import Tables
from tests.conftest import data_dir, row_bag

EXTRACT = extract.EXTRACT_COLUMNS


def versions_one_by_one(t, day, delay):
    """Five separate runs of one day, by the run clock and changed tables."""
    morning = datetime.combine(day, time(6)) + timedelta(days=1)
    early = t.with_table("observation_param", t.observation_param.where(F.col("RecordedDtm") <= F.lit(morning).cast("timestamp_ntz")))
    rules = ["account", "membership", "lookback"]
    for k in range(5):
        clock = RunClock(RunDays(day, day), delays={r: delay for r in rules[:k]})
        rows = extract.extract_rows(t if k == 4 else early, clock).select(*EXTRACT).collect()
        yield {tuple(r) for r in rows}


@pytest.mark.parametrize("folder, day", [("sf0.01", date(2026, 1, 20)), ("odd", date(2026, 2, 22))])
def test_drift_reasons_equal_separate_runs(spark, folder, day):
    t = Tables(spark, data_dir(folder))
    v = list(versions_one_by_one(t, day, 7))
    expected = set()
    for note in {r[0] for r in v[0] ^ v[4]}:
        own = [{r for r in rows if r[0] == note} for rows in v]
        cause = next(c for k, c in enumerate(drift.CAUSES.values()) if own[k] != own[k + 1])
        expected.add((day, note, cause, len(own[0] - own[4]), len(own[4] - own[0])))
    rows = jobs.extract_rerun_drift_reasons(spark, data_dir(folder), day - timedelta(days=1), day)
    assert rows.columns == ["run_day", "DocumentGUID", "cause", "only_first", "only_rerun"]
    assert {tuple(r) for r in rows.where(F.col("run_day") == day).collect()} == expected


def test_versions_carry_a_digest_that_tells_all_rows_apart(spark):
    # Made-up rows of one note, which differ in a null, a text's place or a fraction of a second.
    at = datetime(2026, 1, 2, 9)
    rows = [(at, None, "a"), (at, "null", "a"), (at, "", "a"), (at, "a", None), (at, "a", ""), (at, 'a","', ""), (at + timedelta(microseconds=1), "a", "")]
    made = spark.createDataFrame(rows, "Author_Date timestamp_ntz, Patient_Name string, Document string")
    made = made.withColumns({"run_day": F.lit(date(2026, 1, 2)), "Signed_Date": F.lit(at), **{c: F.lit(1) for c in drift.NOTE_KEYS}})
    found = drift._digested(made.union(made))
    assert not {"Author_Date", "Patient_Name", "Document"} & set(found.columns) and found.distinct().count() == len(rows)


def test_each_cause_is_told_apart(spark):
    # Made-up notes: one row of each version, which changes with one rule.
    empty = dict.fromkeys(EXTRACT)
    rows = []
    for note, change in ((1, 1), (2, 2), (3, 3), (4, 4), (5, 9)):
        rows += [(date(2026, 1, 2), v, note, "late" if v >= change else "early") for v in range(5)]
    # Changed back in the end, gone in the rerun, and new in it.
    rows += [(date(2026, 1, 2), v, 6, "late" if v == 2 else "early") for v in range(5)]
    rows += [(date(2026, 1, 2), v, 7, None) for v in range(3)] + [(date(2026, 1, 3), 4, 7, None)]
    made = spark.createDataFrame(rows, "run_day date, version int, DocumentGUID bigint, Service string")
    made = made.select("*", *[F.lit(None).cast("string").alias(c) for c in empty if c not in ("DocumentGUID", "Service")])
    found = {(r.run_day.day, r.DocumentGUID): (r.cause, r.only_first, r.only_rerun) for r in drift.drift_reasons(made).collect()}
    assert found == {
        (2, 1): ("account_expiry", 1, 1), (2, 2): ("membership_change", 1, 1), (2, 3): ("lookback_cutoff", 1, 1),
        (2, 4): ("new_observation", 1, 1), (2, 7): ("lookback_cutoff", 1, 0), (3, 7): ("new_observation", 0, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roster_versions_give_the_roster_of_any_instant(spark, folder):
    t = Tables(spark, data_dir(folder))
    first, last = datetime(2026, 1, 1), datetime(2026, 3, 2, 6)
    versions = jobs.roster_history(spark, data_dir(folder), first, last).cache()
    expiries = [r[0] for r in t.user_account.select("ExpiryDtm").union(t.group_membership.select("ExpiryDtm")).distinct().collect() if r[0] and first < r[0] < last]
    step = timedelta(microseconds=1)
    instants = [first, last, *(e + d for e in sorted(expiries)[::max(1, len(expiries) // 4)] for d in (-step, timedelta(0), timedelta(days=1) - step, timedelta(days=1)))]
    for at in [x for x in instants if first <= x <= last][:14]:
        assert row_bag(roster.roster_as_known(versions, at).collect()) == row_bag(roster.provider_roster(t, clock_for(at)).distinct().collect())
    # Each period is as long as it can be.
    rows = versions.collect()
    ends = {(*r[:5], r.valid_to) for r in rows if r.valid_to}
    assert not ends & {(*r[:5], r.valid_from) for r in rows} and len(rows) == len(set(rows))


def test_other_parameters_cannot_leave_their_rows_behind(spark, monkeypatch):
    t, day = Tables(spark, data_dir("sf0.01")), date(2026, 3, 1)
    out = os.path.join(tempfile.mkdtemp(prefix="noteledger-stop-"), "out")
    runs, late = RunDays(day, day), RunDays(day, day, rerun_delay_days=300)
    jobs.run_extract_backfill(t, out, runs)
    rows = row_bag(jobs.read_backfill(spark, out, runs).collect())

    def stop(*_):
        raise KeyboardInterrupt

    # A run with other parameters stops after it has written its rows.
    with monkeypatch.context() as m:
        m.setattr("noteledger.sources.daytable._loads", stop)
        m.setattr(jobs, "days_made_from", lambda *_: set())
        m.setattr(jobs, "days_by_inputs", lambda *_: {})
        with pytest.raises(KeyboardInterrupt):
            jobs.run_extract_backfill(t, out, late)
    assert jobs.run_extract_backfill(t, out, runs) == []
    assert row_bag(jobs.read_backfill(spark, out, runs).collect()) == rows
    assert jobs.run_extract_backfill(t, out, late) == [day] == jobs.run_extract_backfill(t, out, runs)
    assert row_bag(jobs.read_backfill(spark, out, runs).collect()) == rows


def test_history_follows_the_change_log(spark):
    log = Tables(spark, data_dir("odd")).document_history
    log = checkpoint_stage(spark)(log.where("ClientDocGUID % 5 = 0"))
    table = os.path.join(tempfile.mkdtemp(prefix="noteledger-follow-"), "table")
    months = {date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)}

    def check(rows, merged):
        assert set(history.follow_history(rows, table)) - {None} == merged
        assert row_bag(history.read_current_history(spark, table).collect()) == row_bag(history.reduce_to_current(rows).collect())
        assert history.follow_history(rows, table) == []

    early = log.where("HistoryDtm < '2026-02-15'")
    check(early, months - {date(2026, 3, 1)})
    check(log, months - {date(2026, 1, 1)})
    # Rows that go from the log go from the table too.
    check(log.where("HistoryDtm >= '2026-01-10'"), {date(2026, 1, 1)})
