"""Reports and maintenance jobs over the change log alone.

The change log is the largest table, so every report here is a single
aggregation or window keyed by note, account or day.  Aggregations combine
partially on the map side before the shuffle, which keeps one very busy
account (an inbound interface makes about a tenth of all changes) from
landing whole in one task.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType

from noteledger.functions.clock import RunClock, interval_seconds
from noteledger.functions.expressions import decode_status, seconds_between, ts_lit
from noteledger.operators.reduce import latest_per_key
from noteledger.sources.daytable import read_days, replace_days
from noteledger.sources.sinks import overwrite_partitions
from noteledger.sources.tables import schema_of

HISTORY_COLUMNS = [
    "GUID", "ClientGUID", "ClientDocGUID", "UserGUID", "HistoryDtm", "CreatedWhen",
    "ArcType", "DocumentStatusType",
]


def window_history(t, clock: RunClock) -> DataFrame:
    """Change-log rows in the clock's window (pushed into the scan)."""
    return clock.restrict_days(t.document_history)


def last_second_of_day(c) -> DataFrame:
    """True for a time strictly after 23:59:59 of its own day."""
    return c > F.to_date(c).cast("timestamp_ntz") + interval_seconds(86399)


def yesterday_last_status(t, clock: RunClock) -> DataFrame:
    """Per note changed in the window: the status label(s) of the rows written
    last (greatest non-null CreatedWhen; ties kept)."""
    h = window_history(t, clock)
    latest = latest_per_key(h, ["ClientDocGUID"], "CreatedWhen")
    return latest.select(
        "ClientDocGUID",
        F.col("CreatedWhen").alias("Signed_Date"),
        decode_status("DocumentStatusType", clock.settings).alias("Is_It_Finalized"),
    ).distinct()


def notes_changed_in_window(t, clock: RunClock) -> DataFrame:
    h = window_history(t, clock)
    return h.groupBy("ClientDocGUID").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("UserGUID").alias("n_users"),
        F.min("HistoryDtm").alias("first_change"),
        F.max("HistoryDtm").alias("last_change"),
    )


def late_history_arrivals(t, clock: RunClock) -> DataFrame:
    """Window changes whose row was written after the window closed."""
    end = clock.window_end(clock.single_day())
    h = window_history(t, clock).where(F.col("CreatedWhen") > end)
    return h.select(
        "GUID", "ClientDocGUID", "HistoryDtm", "CreatedWhen",
        seconds_between("CreatedWhen", "HistoryDtm").alias("lag_seconds"),
    )


def lost_last_second_changes(t) -> DataFrame:
    """Per day, changes after 23:59:59 that belong to no daily window."""
    h = t.document_history.where(last_second_of_day(F.col("HistoryDtm")))
    return h.groupBy(F.to_date("HistoryDtm").alias("day")).agg(F.count(F.lit(1)).alias("n_lost"))


def duplicate_history_rows(t) -> DataFrame:
    """GUIDs sent more than once: exact repeats versus differing re-sends."""
    versions = t.document_history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_guid = versions.groupBy("GUID").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_guid.where(F.col("n_rows") > 1).select(
        "GUID", "n_rows", "n_versions", (F.col("n_versions") == 1).alias("exact_only")
    )


def provider_daily_activity(t, per_task: int = 500_000) -> DataFrame:
    """Changes, notes and patients of each account and day.

    Notes and patients are counted on their own, in tasks of about ``per_task``
    changes, so a task's memory stays the same however long the log is.
    """
    h = t.document_history.withColumn("day", F.to_date("HistoryDtm"))
    tasks = 1 + h.count() // per_task
    account = ["UserGUID", "day"]

    def each(item: str) -> DataFrame:
        return h.repartition(tasks, *account, item).groupBy(*account, item)

    notes = each("ClientDocGUID").agg(F.count("*").alias("n"), F.min("HistoryDtm").alias("first"), F.max("HistoryDtm").alias("last"))
    patients = each("ClientGUID").agg(F.lit(0).cast("bigint").alias("n"))
    items = notes.unionByName(patients, allowMissingColumns=True)
    return items.groupBy(*account).agg(
        F.sum("n").alias("n_changes"),
        F.count("ClientDocGUID").alias("n_notes"),
        F.count("ClientGUID").alias("n_patients"),
        F.min("first").alias("first_change"),
        F.max("last").alias("last_change"),
    )


def note_status_transitions(t) -> DataFrame:
    """Counts of consecutive (previous status, status) pairs along each note's
    de-duplicated change history, ordered by change time, GUID, written time
    and status (nulls first).

    A note's history is split into hourly buckets so that one very busy note
    is spread over many window partitions: pairs inside a bucket come from a
    window over (note, hour); pairs across buckets come from a small summary
    holding each bucket's first and last row, ordered per note.
    """
    # One shuffle on (note, hour) serves the de-duplication, the window and the
    # bucket summary; both branches reuse it.
    h = (
        t.document_history.withColumn("_hour", F.date_format("HistoryDtm", "yyyy-MM-dd HH"))
        .repartition("ClientDocGUID", "_hour")
        .distinct()
    )
    order = [
        F.col("HistoryDtm").asc_nulls_first(),
        F.col("GUID").asc_nulls_first(),
        F.col("CreatedWhen").asc_nulls_first(),
        F.col("DocumentStatusType").asc_nulls_first(),
    ]
    w = Window.partitionBy("ClientDocGUID", "_hour").orderBy(*order)
    inside = h.select(
        F.lag("DocumentStatusType").over(w).alias("from_status"),
        F.col("DocumentStatusType").alias("to_status"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("_pos") > 1).drop("_pos")
    # Struct order compares field by field with nulls lowest: the same order.
    key = F.struct("HistoryDtm", "GUID", "CreatedWhen", "DocumentStatusType")
    ends = h.groupBy("ClientDocGUID", "_hour").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    wb = Window.partitionBy("ClientDocGUID").orderBy(F.col("_hour").asc_nulls_first())
    across = ends.select(
        F.lag("last").over(wb)["DocumentStatusType"].alias("from_status"),
        F.col("first")["DocumentStatusType"].alias("to_status"),
        F.row_number().over(wb).alias("_pos"),
    ).where(F.col("_pos") > 1).drop("_pos")
    pairs = inside.unionByName(across)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))


def expired_account_changes(t, clock: RunClock) -> DataFrame:
    """Window changes by accounts that were missing, inactive or expired at
    the time of the change."""
    h = window_history(t, clock).select("GUID", "UserGUID", "ClientDocGUID", "HistoryDtm")
    u = t.user_account.select(
        F.col("GUID").alias("u_GUID"), F.col("Active").alias("u_Active"),
        F.col("ExpiryDtm").alias("u_Expiry"),
    )
    j = h.join(u, h["UserGUID"] == u["u_GUID"], "left")
    issue = (
        F.when(F.col("u_GUID").isNull(), "no_account")
        .when(F.col("u_Active") == 0, "inactive")
        .when(F.col("u_Expiry").isNotNull() & (F.col("u_Expiry") <= F.col("HistoryDtm")), "expired")
    )
    return j.select("GUID", "UserGUID", "ClientDocGUID", "HistoryDtm", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


# --- load validation -------------------------------------------------------

def history_load_validation(t) -> DataFrame:
    """Every change-log row with ``accepted`` and the first failing ``reason``."""
    h = t.document_history
    d = t.client_document.select(
        F.col("GUID").alias("d_GUID"), F.col("ClientGUID").alias("d_ClientGUID"),
        F.col("ArcType").alias("d_ArcType"),
    )
    j = h.join(d, h["ClientDocGUID"] == d["d_GUID"], "left")
    reason = (
        F.when(F.col("d_GUID").isNull(), "orphan_note")
        .when(~F.col("d_ClientGUID").eqNullSafe(F.col("ClientGUID")), "patient_mismatch")
        .when(~F.col("d_ArcType").eqNullSafe(F.col("ArcType")), "arc_mismatch")
        .when(
            F.col("DocumentStatusType").isNull() | ~F.col("DocumentStatusType").between(0, 9),
            "status_unknown",
        )
        .when(F.col("CreatedWhen").isNull(), "created_missing")
    )
    return j.select(*HISTORY_COLUMNS, reason.isNull().alias("accepted"), reason.alias("reason"))


def write_validated_history(validated: DataFrame, location: str) -> None:
    """Write the verdicts in one pass: accepted rows form the clean table
    ``<location>/accepted=true`` and rejected rows, with their reason, the
    quarantine table ``<location>/accepted=false``.  A reload replaces both."""
    (
        validated.select(*HISTORY_COLUMNS, "reason", "accepted")
        .write.mode("overwrite")
        .partitionBy("accepted")
        .parquet(location)
    )


def read_clean_history(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schema_of("document_history")).parquet(os.path.join(location, "accepted=true"))


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    schema = schema_of("document_history").add("reason", StringType())
    return spark.read.schema(schema).parquet(os.path.join(location, "accepted=false"))


def read_validated_history(spark: SparkSession, location: str) -> DataFrame:
    schema = schema_of("document_history").add("reason", StringType()).add("accepted", BooleanType())
    return spark.read.schema(schema).parquet(location).select(*HISTORY_COLUMNS, "accepted", "reason")


# --- day-partitioned layout ------------------------------------------------

def with_history_day(h: DataFrame) -> DataFrame:
    return h.select(*HISTORY_COLUMNS, F.to_date("HistoryDtm").alias("day"))


def write_history_by_day(h: DataFrame, location: str, whole: bool = False) -> None:
    """Lay change-log rows out as ``<location>/day=YYYY-MM-DD``.

    Rows are range-partitioned by (day, note) first, so each task writes one
    or two days and every day is split over several tasks however large it
    is; within a day rows are clustered by note, which keeps Parquet
    statistics selective.  Only the days present in ``h`` are replaced, or the
    ``whole`` table, so that days gone from the source go here too.
    """
    laid_out = with_history_day(h).repartitionByRange("day", "ClientDocGUID")
    if whole:
        laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(location)
    else:
        overwrite_partitions(laid_out, location, "day")


def read_history_by_day(spark: SparkSession, location: str) -> DataFrame:
    schema = schema_of("document_history").add("day", DateType())
    return spark.read.schema(schema).parquet(location)


# --- upsert by change GUID -------------------------------------------------

# Preference among rows of one change GUID: the latest written version first,
# then the remaining columns, each descending with nulls last.
UPSERT_PREFERENCE = [
    "CreatedWhen", "HistoryDtm", "DocumentStatusType", "UserGUID", "ClientDocGUID",
    "ClientGUID", "ArcType",
]


def reduce_to_current(rows: DataFrame) -> DataFrame:
    """One row per GUID: the preferred version.

    ``max`` over a struct compares field by field with nulls lowest, which is
    exactly "descending, nulls last"; it is a hash aggregate with map-side
    partial combination, so a GUID sent many times costs nothing extra.
    """
    best = rows.groupBy("GUID").agg(F.max(F.struct(*UPSERT_PREFERENCE)).alias("_best"))
    return best.select("GUID", *[F.col("_best")[c].alias(c) for c in UPSERT_PREFERENCE]).select(
        *HISTORY_COLUMNS
    )


def upsert_history(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Merge a batch of change-log rows into the current-history table.

    The table is kept by change day.  A batch rewrites only the days it
    touches: the days of its own rows and the days where its GUIDs currently
    live (found from the GUID column alone), so a re-send that moves a change
    to another day is still merged.  All touched days change at once: a stop
    leaves the table as before or as after the batch.  The merge keeps the
    preferred version per GUID under a total order, so the result does not
    depend on batch order or split, and merging a batch again changes nothing.
    """
    schema = schema_of("document_history")
    incoming = with_history_day(batch)
    table = read_days(spark, table_dir, schema)
    moved = table.select("GUID", "day").join(incoming.select("GUID"), "GUID", "left_semi")
    touched = [r["day"] for r in incoming.select("day").unionByName(moved.select("day")).distinct().collect()]
    if not touched:
        return
    current = read_days(spark, table_dir, schema, touched)
    merged = with_history_day(reduce_to_current(current.unionByName(incoming)))
    replace_days(merged, table_dir, touched, "ClientDocGUID")


def read_current_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_days(spark, table_dir, schema_of("document_history")).select(*HISTORY_COLUMNS)


BATCHES = "month date, n bigint, digest decimal(38,0), seq timestamp"


def follow_history(log: DataFrame, table_dir: str) -> list[date | None]:
    """Merge into the current-history table what is new in the change log.

    The log counts as one batch per month of change.  A batch whose rows are the
    same as when it was last merged is skipped, so a call without news reads
    the log once and writes nothing.  If rows have gone from the log that the
    table still holds, the table is made anew, in one load.  Returns the months merged.
    """
    spark, place = log.sparkSession, os.path.join(table_dir, "batches")
    month = F.trunc("HistoryDtm", "month")
    row = F.xxhash64(*HISTORY_COLUMNS, *[F.col(c).isNull() for c in HISTORY_COLUMNS]).cast("decimal(38,0)")
    now = {r["month"]: (r["n"], r["digest"]) for r in log.groupBy(month.alias("month")).agg(F.count("*").alias("n"), F.sum(row).alias("digest")).collect()}
    try:
        last = spark.read.schema(BATCHES).parquet(place).groupBy("month").agg(F.max(F.struct("seq", "n", "digest")).alias("x")).collect()
        before = {r["month"]: (r["x"]["n"], r["x"]["digest"]) for r in last if r["x"]["n"]}
    except AnalysisException:
        before = {}  # nothing merged yet
    changed = sorted((m for m in {*now, *before} if now.get(m) != before.get(m)), key=lambda m: (m is None, m))
    if not changed:
        return []
    table = read_current_history(spark, table_dir)
    kept = log.select(*[F.col(c).alias("k_" + c) for c in HISTORY_COLUMNS])
    gone = table.join(kept, [F.col(c).eqNullSafe(F.col("k_" + c)) for c in HISTORY_COLUMNS], "left_anti")
    if not gone.isEmpty():
        rows = with_history_day(reduce_to_current(log))
        days = {r["day"] for r in read_days(spark, table_dir, schema_of("document_history")).select("day").union(rows.select("day")).distinct().collect()}
        replace_days(rows, table_dir, days, "ClientDocGUID")
    else:
        for m in changed:
            # Bounds on the column itself reach the scan; a computed month doesn't.
            at = F.col("HistoryDtm")
            end = None if m is None else (m + timedelta(days=32)).replace(day=1)
            upsert_history(spark, table_dir, log.where(at.isNull() if m is None else (at >= ts_lit(m)) & (at < ts_lit(end))))
    record = [(m, *now.get(m, (0, None)), datetime.now()) for m in changed]
    spark.createDataFrame(record, BATCHES).coalesce(1).write.mode("append").parquet(place)
    return changed
