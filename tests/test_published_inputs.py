"""Published rows follow their inputs, and stops leave nothing half done."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from noteledger import jobs
from noteledger.config import SETTINGS, RunDays
from noteledger.functions.expressions import seconds_between, ts_lit
from noteledger.plans import history
from noteledger.plans.roster import division_timeline, holds_at, user_divisions
from noteledger.functions.clock import clock_for
from noteledger.sources.tables import Tables
from noteledger.streaming.changelog import COMMITTED, SNAPSHOTS, batch_writer, current_rows
from tests.conftest import data_dir, row_bag


def fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="noteledger-inputs-"), "out")


def test_backfill_follows_source_and_run_time(spark):
    t, out, day = Tables(spark, data_dir("sf0.01")), fresh_dir(), date(2026, 3, 1)
    assert jobs.run_extract_backfill(t, out, RunDays(day, day)) == [day]
    assert jobs.run_extract_backfill(t, out, RunDays(day, day)) == []
    assert jobs.run_extract_backfill(t, out, RunDays(day, day, time(23))) == [day]
    copy = fresh_dir()
    t.document_history.limit(0).write.parquet(copy)
    changed = t.with_table("document_history", spark.read.schema(t.document_history.schema).parquet(copy))
    assert jobs.run_extract_backfill(changed, out, RunDays(day, day, time(23))) == [day]
    assert jobs.read_backfill(spark, out, RunDays(day, day)).isEmpty()
    assert jobs.run_extract_backfill(changed, out, RunDays(day, day, time(23))) == []


def test_new_rows_recompute_only_the_days_they_affect(spark):
    whole, day, runs = Tables(spark, data_dir("sf0.01")), date(2026, 2, 11), RunDays(date(2026, 2, 10), date(2026, 2, 12))
    expected = fresh_dir()
    jobs.run_extract_backfill(whole, expected, runs)
    # A note with a service that changed on one day only: its rows arrive last.
    once = whole.document_history.groupBy("ClientDocGUID").agg(F.min(F.to_date("HistoryDtm")).alias("a"), F.max(F.to_date("HistoryDtm")).alias("b"))
    once = once.where((F.col("a") == F.lit(day)) & (F.col("b") == F.lit(day)))
    rows = jobs.read_backfill(spark, expected, RunDays(day, day)).where("Service is not null")
    note = rows.join(once, F.col("DocumentGUID") == F.col("ClientDocGUID")).agg(F.min("DocumentGUID")).first()[0]
    document = whole.client_document.where(F.col("GUID") == note).first()
    observed = [r[0] for r in whole.observation_param.where(F.col("OwnerGUID") == note).select("ObservationDocumentGUID").collect()]
    late = {
        "document_history": F.col("ClientDocGUID") == note, "client_document": F.col("GUID") == note,
        "client_visit": F.col("GUID") == document.ClientVisitGUID, "observation_param": F.col("OwnerGUID") == note,
        "obs_list_value": F.col("ParentGUID").isin(observed), "user_account": F.col("GUID") == document.AuthoredProviderGUID,
        "obs_catalog_item": F.lit(False),
    }
    folder, out = fresh_dir(), fresh_dir()
    for name, held in late.items():
        whole[name].where(~F.coalesce(held, F.lit(False))).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def tables():
        now = whole
        for name in late:
            now = now.with_table(name, spark.read.schema(whole[name].schema).parquet(os.path.join(folder, f"{name}.parquet")))
        return now

    assert jobs.run_extract_backfill(tables(), out, runs) == runs.days()
    for name, held in late.items():
        whole[name].where(held).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        computed = jobs.run_extract_backfill(tables(), out, runs)
        if name in ("client_visit", "user_account"):
            assert day in computed
        else:
            assert computed == (runs.days() if name == "obs_catalog_item" else [day]), name
        if name in ("client_document", "obs_list_value"):  # each covers the tables before it
            full = fresh_dir()
            jobs.run_extract_backfill(tables(), full, runs)
            assert row_bag(jobs.read_backfill(spark, out, runs).collect()) == row_bag(jobs.read_backfill(spark, full, runs).collect()), name
    assert jobs.run_extract_backfill(tables(), out, runs) == []
    assert row_bag(jobs.read_backfill(spark, out, runs).collect()) == row_bag(jobs.read_backfill(spark, expected, runs).collect())


def test_whole_day_layout_drops_days_gone_from_the_source(spark):
    h, out = Tables(spark, data_dir("sf0.01")).document_history, fresh_dir()
    history.write_history_by_day(h, out, whole=True)
    less = h.where(F.col("HistoryDtm") < "2026-02-01")
    history.write_history_by_day(less, out, whole=True)
    assert history.read_history_by_day(spark, out).count() == less.count()


def test_half_written_snapshot_is_ignored_and_replaced(spark):
    out, schema = fresh_dir(), "k bigint, v bigint"
    write = batch_writer(out, ["k"], schema, compact_every=2)

    def batch(*rows):
        return spark.createDataFrame(list(rows), schema)

    write(batch((1, 1), (2, 1)), 0)
    # A stop left a snapshot with one of two keys, and no commit.
    batch((1, 1)).write.parquet(os.path.join(out, SNAPSHOTS, "upto=1"))
    assert row_bag(current_rows(spark, out, ["k"], schema).collect()) == row_bag([(1, 1), (2, 1)])
    write(batch((1, 5)), 1)
    write(batch((1, 5)), 1)
    write(batch((3, 7)), 2)
    assert spark.read.parquet(os.path.join(out, COMMITTED)).count() == 1
    assert row_bag(current_rows(spark, out, ["k"], schema).collect()) == row_bag([(1, 5), (2, 1), (3, 7)])


def test_division_at_the_instant_of_expiry(spark):
    as_of = datetime(2026, 3, 2, 6)
    rows = [(1, 10, "Med", as_of), (1, 11, "Surg", None), (2, 10, "Med", as_of)]
    members = spark.createDataFrame(rows, "UserGUID bigint, SignatureGroupGUID bigint, GroupDescription string, ExpiryDtm timestamp_ntz")
    users = spark.createDataFrame([(1, "ATTENDING", None, 1), (2, "ATTENDING", None, 1)], "GUID bigint, OccupationCode string, ExpiryDtm timestamp_ntz, Active int")
    t = Tables(spark, data_dir("sf0.01")).with_table("group_membership", members).with_table("user_account", users)
    one_day = {r["GUID"]: r["Division"] for r in user_divisions(t, clock_for(as_of)).collect()}
    ranged = users.join(division_timeline(t), "GUID").where(holds_at(ts_lit(as_of), F.col("valid_after"), F.col("valid_until")))
    assert {r["GUID"]: r["Division"] or SETTINGS.no_division for r in ranged.collect()} == one_day
    assert one_day[1] == "Surg"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_differences_know_no_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            seconds_between(ts_lit("2026-03-08 03:30:00"), ts_lit("2026-03-08 02:30:00")),
            seconds_between(ts_lit("2026-03-02 06:00:00"), ts_lit("2026-03-02 06:00:00.5")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (3600.0, -0.5)
