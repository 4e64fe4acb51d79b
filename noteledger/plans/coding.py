"""Reports for the coders who bill visits from the daily extracts.

``rows`` is the published extract of a range of days (with ``run_day``).  A
note is finished if any of its rows is final or complete; a visit can be coded
once all its notes are finished.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteledger.config import FINISHED_CODES, FINISHED_LABELS, UNFINISHED_CODES
from noteledger.functions.clock import RunClock, interval_seconds
from noteledger.functions.expressions import decode_status, hours_between, seconds_between, ts_lit
from noteledger.plans.extract import EXTRACT_COLUMNS
from noteledger.plans.history import reduce_to_current
from noteledger.plans.notes import eligible_recent_notes, visit_note_match
from noteledger.plans.roster import user_divisions


def _finished() -> Column:
    return F.coalesce(F.col("Is_It_Finalized").isin(list(FINISHED_LABELS)), F.lit(False))


def newest_per_note(rows: DataFrame) -> DataFrame:
    """Each note as its newest extract shows it (all its rows of that day),
    with the first day it occurs on and the number of such days."""
    note = Window.partitionBy("DocumentGUID")
    days = rows.select(
        *EXTRACT_COLUMNS, "run_day",
        F.max("run_day").over(note).alias("last_run_day"),
        F.min("run_day").over(note).alias("first_run_day"),
        F.size(F.collect_set("run_day").over(note)).cast("bigint").alias("n_days"),
    )
    return days.where(F.col("run_day") == F.col("last_run_day")).drop("last_run_day")


def _uncoded_notes(t, rows: DataFrame, as_of: datetime) -> DataFrame:
    """The notes of discharged visits that nobody has coded by ``as_of``: one
    row per note, with its author, its state and its visit."""
    states = newest_per_note(rows).groupBy("DocumentGUID").agg(
        (~F.max(_finished())).alias("open"),
        (F.max(F.col("Resident_Involvement") == "Yes") & ~F.max(F.col("Attestation_Present") == "Yes")).alias("unattested"),
    )
    notes = t.client_document.select(F.col("GUID").alias("DocumentGUID"), F.col("ClientVisitGUID").alias("VisitGUID"), "AuthoredProviderGUID")
    visits = t.client_visit.where(F.col("DischargeDtm") <= ts_lit(as_of)).select(
        F.col("GUID").alias("VisitGUID"), F.col("VisitIDCode").alias("HQ_Visit_Number"), F.col("IDCode").alias("MRN"), "DischargeDtm",
        F.floor(seconds_between(ts_lit(as_of), "DischargeDtm") / F.lit(86400)).cast("int").alias("days_waiting"),
    )
    coded = t.coding_event.where(F.col("CodedDtm") <= ts_lit(as_of)).select(F.col("ClientVisitGUID").alias("VisitGUID"))
    return states.join(notes, "DocumentGUID").join(visits, "VisitGUID").join(coded, "VisitGUID", "left_anti")


def uncoded_visit_worklist(t, rows: DataFrame, as_of: datetime) -> DataFrame:
    """Per discharged, uncoded visit: how long it waits, its notes, and
    whether all are finished."""
    visit = ["VisitGUID", "HQ_Visit_Number", "MRN", "DischargeDtm", "days_waiting"]
    g = _uncoded_notes(t, rows, as_of).groupBy(*visit).agg(
        F.count("*").alias("n_notes"), F.count_if("open").alias("n_open"), F.count_if("unattested").alias("n_unattested")
    )
    return g.select(*visit, "n_notes", "n_open", (F.col("n_open") == 0).alias("ready"), "n_unattested")


def authors_blocking_coding(t, rows: DataFrame, as_of: datetime) -> DataFrame:
    """Per author of unfinished notes: the visits that wait for them, and
    those that wait for no one else."""
    per_visit = _uncoded_notes(t, rows, as_of).where("open").groupBy("VisitGUID", "AuthoredProviderGUID", "days_waiting").agg(F.count("*").alias("n"))
    authors = F.count("*").over(Window.partitionBy("VisitGUID"))
    return per_visit.withColumn("authors", authors).groupBy("AuthoredProviderGUID").agg(
        F.sum("n").alias("n_open_notes"), F.count("*").alias("n_visits"),
        F.count_if(F.col("authors") == 1).alias("n_visits_alone"), F.max("days_waiting").alias("longest_wait_days"),
    )


def coding_wait_times(t, rows: DataFrame, run_time: time) -> DataFrame:
    """Per visit: when an extract first showed all its notes of that day
    finished, and how long its coding took from then."""
    notes = t.client_document.select(F.col("GUID").alias("DocumentGUID"), F.col("ClientVisitGUID").alias("VisitGUID"))
    finished = rows.groupBy("DocumentGUID", "run_day").agg(F.max(_finished()).alias("finished"))
    ready = finished.join(notes, "DocumentGUID").groupBy("VisitGUID", "run_day").agg(F.min("finished").alias("ready")).where("ready")
    run = interval_seconds(86400 + run_time.hour * 3600 + run_time.minute * 60 + run_time.second)
    first = ready.groupBy("VisitGUID").agg((F.min("run_day").cast("timestamp_ntz") + run).alias("ready_at"))
    events = t.coding_event.where("CodedDtm is not null").withColumnRenamed("ClientVisitGUID", "VisitGUID")
    since = F.col("CodedDtm") >= F.col("ready_at")
    g = first.join(events, "VisitGUID", "left").groupBy("VisitGUID", "ready_at").agg(
        F.min(F.when(since, F.col("CodedDtm"))).alias("coded_at"), F.coalesce(F.max(~since), F.lit(False)).alias("coded_before")
    )
    return g.select("VisitGUID", "ready_at", "coded_at", hours_between("coded_at", "ready_at").alias("wait_hours"), "coded_before")


def coding_waits_by_day(waits: DataFrame) -> DataFrame:
    """Per day of ``ready_at``: visits, those coded since, and the median wait."""
    return waits.groupBy(F.to_date("ready_at").alias("ready_day")).agg(
        F.count("*").alias("n_visits"), F.count("coded_at").alias("n_coded"), F.median("wait_hours").alias("median_wait_hours")
    )


def changes_after_coding(t, clock: RunClock) -> DataFrame:
    """Notes added or changed after their visit was last coded, with their
    status then and now."""
    as_of = clock.as_of(clock.single_day())
    coded = t.coding_event.where(F.col("CodedDtm") <= as_of).groupBy(F.col("ClientVisitGUID").alias("VisitGUID")).agg(F.max("CodedDtm").alias("coded_at"))
    live = t.client_document.where("IsCanceled = 0").select(F.col("GUID").alias("DocumentGUID"))
    notes = visit_note_match(t, clock.settings).join(coded, "VisitGUID").join(live, "DocumentGUID", "left_semi")
    changes = t.document_history.where(F.col("HistoryDtm") <= as_of).select(
        "GUID", F.col("ClientDocGUID").alias("DocumentGUID"), "ClientGUID", "ArcType", "HistoryDtm", "CreatedWhen", "DocumentStatusType"
    )
    after = F.col("HistoryDtm") > F.col("coded_at")
    # The greatest struct is the last change, nulls counting as earliest.
    order = F.struct("HistoryDtm", "CreatedWhen", "GUID", "DocumentStatusType")
    g = changes.join(notes, ["DocumentGUID", "ClientGUID", "ArcType"]).groupBy("DocumentGUID", "VisitGUID", "coded_at").agg(
        F.count_distinct(F.when(after, F.col("GUID"))).alias("n_changes"), F.max(F.when(~after, order)).alias("then"), F.max(order).alias("now")
    )
    return g.where("n_changes > 0").select(
        "DocumentGUID", "VisitGUID", "coded_at", "n_changes",
        F.when(F.col("then").isNotNull(), decode_status(F.col("then.DocumentStatusType"), clock.settings)).alias("status_when_coded"),
        decode_status(F.col("now.DocumentStatusType"), clock.settings).alias("status_now"),
    )


def known_by_run(t, clock: RunClock):
    """The tables with the change log as it stood at the run of each day."""
    in_time = F.col("CreatedWhen") <= clock.as_of(F.to_date("HistoryDtm"))
    return t.with_table("document_history", t.document_history.where(in_time))


def late_notes(t, clock: RunClock) -> DataFrame:
    """The notes of each day with changes that were logged only after its run.
    Only their rows can differ from those published then."""
    late = clock.restrict_days(t.document_history).where(F.col("CreatedWhen") > clock.as_of(F.to_date("HistoryDtm")))
    return late.select(F.to_date("HistoryDtm").alias("run_day"), F.col("ClientDocGUID").alias("DocumentGUID")).distinct()


def only_notes(t, notes: DataFrame):
    """The tables with no other notes than ``notes``, and their changes of the same days only."""
    log, documents = t.document_history, t.client_document
    changed = (log["ClientDocGUID"] == notes["DocumentGUID"]) & (F.to_date(log["HistoryDtm"]) == notes["run_day"])
    return t.with_table("document_history", log.join(notes, changed, "left_semi")).with_table(
        "client_document", documents.join(notes, documents["GUID"] == notes["DocumentGUID"], "left_semi")
    )


def late_change_corrections(published: DataFrame, complete: DataFrame) -> DataFrame:
    """The complete rows of each day's notes whose published rows differ, and
    whether the note was missed or has changed."""
    note = ["run_day", "DocumentGUID"]
    rows = published.withColumn("side", F.lit(0)).unionByName(complete.withColumn("side", F.lit(1)))
    one_sided = rows.groupBy(*complete.columns).agg(F.min("side").alias("lo"), F.max("side").alias("hi")).where("lo = hi")
    seen = published.select(*note).distinct().withColumn("seen", F.lit(True))
    corrected = complete.join(one_sided.select(*note), note, "left_semi").join(seen, note, "left")
    return corrected.select(*complete.columns, F.when(F.col("seen"), "changed").otherwise("missed").alias("correction"))


def reopened_notes(t) -> DataFrame:
    """Notes that were finished and became unfinished again: how often, when and
    by whom last, for how many hours in all, and whether they still are.

    Only changes that turn a note finished or unfinished matter; statuses that
    do neither leave a note as it was.
    """
    finished = F.col("DocumentStatusType").isin(*FINISHED_CODES)
    telling = reduce_to_current(t.document_history).where(finished | F.col("DocumentStatusType").isin(*UNFINISHED_CODES))
    order = Window.partitionBy("ClientDocGUID").orderBy("HistoryDtm", "GUID")
    states = telling.select("ClientDocGUID", "HistoryDtm", "GUID", "UserGUID", finished.alias("finished"))
    turns = states.withColumn("before", F.lag("finished").over(order)).where(F.col("before").isNull() | (F.col("before") != F.col("finished")))
    # Turns alternate, so the next one after a reopening finishes the note.
    turns = turns.withColumn("until", F.lead("HistoryDtm").over(order))
    reopening = F.col("before") & ~F.col("finished")
    last = F.max(F.when(reopening, F.struct("HistoryDtm", "GUID", "UserGUID")))
    seconds = (F.col("until") - F.col("HistoryDtm")).cast("interval second").cast("decimal(18,6)")
    notes = turns.groupBy("ClientDocGUID").agg(
        F.count_if(reopening).alias("n_reopened"), last.alias("last"), F.sum(F.when(reopening, seconds)).alias("seconds"),
        F.max(F.struct("HistoryDtm", "GUID", (~F.col("finished")).alias("open"))).alias("end"),
    ).where("n_reopened > 0")
    visits = t.client_document.groupBy("GUID").agg(F.min("ClientVisitGUID").alias("VisitGUID"))
    return notes.join(visits, F.col("ClientDocGUID") == F.col("GUID"), "left").select(
        F.col("ClientDocGUID").alias("DocumentGUID"), "VisitGUID", "n_reopened", F.col("last.HistoryDtm").alias("last_reopened_at"),
        F.col("last.UserGUID").alias("reopened_by"), (F.coalesce("seconds", F.lit(0)).cast("double") / 3600).alias("hours_reopened"),
        F.col("end.open").alias("still_open"),
    )


def time_until_final(t, clock: RunClock, start: datetime) -> DataFrame:
    """Per division, the share of notes still open after so many hours, for
    notes written since ``start``.

    Notes that are open at the run instant count as at risk for as long as they
    were watched (a product-limit estimate).
    """
    as_of = clock.as_of(clock.single_day())
    notes = eligible_recent_notes(t, clock).where(F.col("AuthoredDtm").between(ts_lit(start), as_of))
    log = t.document_history.where(F.col("DocumentStatusType").isin(*FINISHED_CODES) & F.col("HistoryDtm").between(ts_lit(start), as_of))
    # One row per note that became final, so busy notes don't multiply.
    log = log.select(F.col("ClientDocGUID").alias("GUID"), "ClientGUID", "ArcType", "HistoryDtm")
    final = notes.select("GUID", "ClientGUID", "ArcType", "AuthoredDtm").distinct().join(log, ["GUID", "ClientGUID", "ArcType"])
    final = final.where(F.col("HistoryDtm") >= F.col("AuthoredDtm")).groupBy("GUID", "ClientGUID", "ArcType", "AuthoredDtm").agg(F.min("HistoryDtm").alias("final_at"))
    watched = notes.join(final, ["GUID", "ClientGUID", "ArcType", "AuthoredDtm"], "left")
    hours = F.floor((F.coalesce("final_at", as_of) - F.col("AuthoredDtm")).cast("interval second").cast("decimal(18,6)") / 3600).cast("int")
    divisions = user_divisions(t, clock).groupBy(F.col("GUID").alias("AuthoredProviderGUID")).agg(F.min("Division").alias("Division"))
    counted = watched.select("AuthoredProviderGUID", hours.alias("hours"), F.col("final_at").isNotNull().alias("final"))
    counted = counted.groupBy("AuthoredProviderGUID", "hours").agg(F.count("*").alias("n"), F.count_if("final").alias("n_final"))
    by_hour = counted.join(divisions, "AuthoredProviderGUID", "left").groupBy("Division", "hours").agg(F.sum("n").alias("n"), F.sum("n_final").alias("n_final"))
    onward = Window.partitionBy("Division").orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_hour.withColumn("n_at_risk", F.sum("n").over(onward)).where("n_final > 0")
    so_far = Window.partitionBy("Division").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        "Division", "hours", "n_at_risk", "n_final", F.product(1 - F.col("n_final") / F.col("n_at_risk")).over(so_far).alias("share_open")
    )
