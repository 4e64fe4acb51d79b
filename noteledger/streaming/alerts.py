"""Alerts for residents' notes that no attending has changed in time.

Notes and changes stream in, in any order and with repeats.  The stream keeps,
for each note, who wrote it when and the first time an attending's change to it
was known.  Alerts are raised from that table at an instant, each once.  So they
don't depend on how the streams were split, and no row comes too late for the
stream, as it would behind a watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noteledger.functions.clock import RunClock, interval_seconds
from noteledger.functions.expressions import ts_lit
from noteledger.plans.notes import eligible_recent_notes, rostered_guids
from noteledger.plans.roster import is_occupation, provider_roster
from noteledger.sources.daytable import read_days, replace_days
from noteledger.streaming.changelog import batch_writer, current_rows
from noteledger.streaming.status import COMPACT_EVERY, table_stream, use_disk_backed_state

HOURS = 24
KEYS = ["GUID", "ClientGUID", "ArcType"]
WATCHED = "GUID bigint, ClientGUID bigint, ArcType int, AuthoredDtm timestamp_ntz, AuthoredProviderGUID bigint, Division string, first_known timestamp_ntz"
ALERTS = "DocumentGUID bigint, AuthoredProviderGUID bigint, Division string, AuthoredDtm timestamp_ntz, due timestamp_ntz"


def watched_notes(t, clock: RunClock, notes: DataFrame, changes: DataFrame, start: datetime) -> DataFrame:
    """Per note: its resident author, division and time of writing (null for notes
    that aren't watched), and when an attending's change was first known.

    The roster is that of ``clock``; ``notes`` and ``changes`` may be streams.
    """
    settings = clock.settings
    residents = provider_roster(t, clock).where(is_occupation("OccupationCode", settings.resident_occupation))
    residents = residents.groupBy(F.col("GUID").alias("AuthoredProviderGUID")).agg(F.min("Division").alias("Division"))
    written = eligible_recent_notes(t.with_table("client_document", notes), clock).where(F.col("AuthoredDtm") >= ts_lit(start))
    written = written.join(residents, "AuthoredProviderGUID").select(*KEYS, F.struct("AuthoredDtm", "AuthoredProviderGUID", "Division").alias("note"))
    attendings = rostered_guids(t, clock, settings.attending_occupation).withColumnRenamed("GUID", "UserGUID")
    known = changes.join(attendings, "UserGUID", "left_semi").select(
        F.col("ClientDocGUID").alias("GUID"), "ClientGUID", "ArcType", F.coalesce("CreatedWhen", "HistoryDtm").alias("known")
    )
    both = written.withColumn("known", F.lit(None).cast("timestamp_ntz")).unionByName(
        known.withColumn("note", F.lit(None).cast(written.schema["note"].dataType))
    )
    state = both.groupBy(*KEYS).agg(F.max("note").alias("note"), F.min("known").alias("first_known"))
    return state.select(*KEYS, "note.*", "first_known")


def start_cosign_watch(t, clock: RunClock, notes_dir: str, changes_dir: str, table_dir: str, checkpoint_dir: str, start: datetime, max_files_per_trigger: int | None = None):
    """Take in all notes and changes that are new since the last run; returns the
    ``StreamingQuery``."""
    use_disk_backed_state(t.spark)
    notes = table_stream(t.spark, "client_document", notes_dir, max_files_per_trigger)
    changes = table_stream(t.spark, "document_history", changes_dir, max_files_per_trigger)
    writer = watched_notes(t, clock, notes, changes, start).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(batch_writer(table_dir, KEYS, WATCHED, COMPACT_EVERY)).trigger(availableNow=True).start()


def raise_alerts(spark: SparkSession, table_dir: str, alerts_dir: str, as_of: datetime) -> None:
    """Append the alerts due by ``as_of`` that were not raised before.

    They are one load of the day of ``as_of``, together with that day's earlier
    alerts, so a stop leaves all of them or none.
    """
    due = F.col("AuthoredDtm") + interval_seconds(HOURS * 3600)
    notes = current_rows(spark, table_dir, KEYS, WATCHED).withColumn("due", due).where(F.col("due") <= ts_lit(as_of))
    overdue = notes.where(F.col("first_known").isNull() | (F.col("first_known") > F.col("due"))).withColumnRenamed("GUID", "DocumentGUID")
    raised = read_days(spark, alerts_dir, StructType.fromDDL(ALERTS))
    today = F.lit(as_of.date())
    new = overdue.join(raised, "DocumentGUID", "left_anti").withColumn("day", today).select(*raised.columns)
    replace_days(raised.where(F.col("day") == today).unionByName(new), alerts_dir, [as_of.date()], "DocumentGUID")


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return read_days(spark, alerts_dir, StructType.fromDDL(ALERTS)).drop("day")
