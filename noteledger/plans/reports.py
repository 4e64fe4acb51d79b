"""Reports over the daily extract, its backfill and the roster.

Each report is one aggregation over rows the extract already produced, so
they can run on the published extract folder instead of recomputing it.
Distinct counts of notes are exact: Spark plans them as a two-level
aggregation (first per group and note, then per group), so no group is
collected into one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.config import FINISHED_LABELS
from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import hours_between, seconds_between
from noteledger.plans.notes import (
    eligible_recent_notes,
    note_is_eligible,
    note_type_resolution,
    rostered_guids,
    with_note_type,
)
from noteledger.plans.observations import observation_summary
from noteledger.plans.roster import user_divisions


def _notes_where(cond: Column) -> Column:
    """Distinct notes among rows meeting ``cond``."""
    return F.count_distinct(F.when(cond, F.col("DocumentGUID")))


def visits_ready_for_coding(extract: DataFrame) -> DataFrame:
    """Per visit: notes, finished notes, open notes, readiness and attested
    notes.  A note counts as finished if any of its tied rows is."""
    finished = F.col("Is_It_Finalized").isin(list(FINISHED_LABELS))
    g = extract.groupBy("HQ_Visit_Number", "MRN").agg(
        F.count_distinct("DocumentGUID").alias("n_notes"),
        _notes_where(finished).alias("n_final"),
        _notes_where(F.col("Attestation_Present") == "Yes").alias("n_attested"),
    )
    return g.select(
        "HQ_Visit_Number", "MRN", "n_notes", "n_final",
        (F.col("n_notes") - F.col("n_final")).alias("n_open"),
        (F.col("n_notes") == F.col("n_final")).alias("ready"),
        "n_attested",
    )


def daily_status_counts(extract: DataFrame) -> DataFrame:
    return extract.groupBy("Division", "Is_It_Finalized").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("DocumentGUID").alias("n_notes")
    )


def resident_notes_without_attestation(extract: DataFrame) -> DataFrame:
    """Finished resident-authored notes that carry no attending attestation."""
    rows = extract.where(
        (F.col("Resident_Involvement") == "Yes")
        & (F.col("Attestation_Present") == "No")
        & F.col("Is_It_Finalized").isin(list(FINISHED_LABELS))
    )
    return rows.select(
        "DocumentGUID", "HQ_Visit_Number", "Authoring_Provider_ID", "Attending_ID",
        "Is_It_Finalized",
    ).distinct()


def notes_without_service(extract: DataFrame) -> DataFrame:
    per_note = extract.groupBy("Note_Type", "DocumentGUID").agg(
        F.max(F.col("Service").isNotNull().cast("int")).alias("has_service")
    )
    return per_note.groupBy("Note_Type").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.sum(1 - F.col("has_service")).cast("bigint").alias("n_missing"),
    )


def service_division_matrix(extract: DataFrame) -> DataFrame:
    return extract.groupBy("Service", "Division").agg(
        F.count_distinct("DocumentGUID").alias("n_notes")
    )


def patient_note_activity(extract: DataFrame) -> DataFrame:
    return extract.groupBy("MRN").agg(
        F.count_distinct("DocumentGUID").alias("n_notes"),
        F.count_distinct("HQ_Visit_Number").alias("n_visits"),
        F.min("Patient_Name").alias("patient_name"),
    )


def division_daily_volume(backfill: DataFrame) -> DataFrame:
    g = backfill.groupBy("run_day", "Division").agg(
        F.count_distinct("DocumentGUID").alias("n_notes"),
        _notes_where(F.col("Resident_Involvement") == "Yes").alias("n_resident"),
        _notes_where(F.col("Attestation_Present") == "Yes").alias("n_attested"),
    )
    return g.withColumn(
        "resident_share", F.col("n_resident").cast("double") / F.col("n_notes").cast("double")
    )


def attending_daily_workload(backfill: DataFrame) -> DataFrame:
    return backfill.groupBy("run_day", "Attending_ID", "Attending").agg(
        F.count_distinct("DocumentGUID").alias("n_notes"),
        _notes_where(F.col("Is_It_Finalized") == "Final").alias("n_final"),
        _notes_where(F.col("Resident_Involvement") == "Yes").alias("n_resident"),
    )


def extract_day_over_day_changes(backfill: DataFrame, day: date) -> DataFrame:
    """Notes that appear, disappear or change their set of last-status labels
    between the extracts of ``day - 1`` and ``day``."""
    prev = F.date_sub(F.lit(day.isoformat()).cast("date"), 1)
    cur = F.lit(day.isoformat()).cast("date")
    rows = backfill.where(F.col("run_day").isin(prev, cur)).select(
        "DocumentGUID", (F.col("run_day") == cur).alias("is_after"), "Is_It_Finalized"
    )
    sets = rows.groupBy("DocumentGUID", "is_after").agg(
        F.array_join(F.array_sort(F.collect_set("Is_It_Finalized")), "|").alias("labels"),
        F.lit(True).alias("present"),
    )
    before = sets.where(~F.col("is_after")).select(
        "DocumentGUID", F.col("labels").alias("labels_before"), F.col("present").alias("in_a")
    )
    after = sets.where(F.col("is_after")).select(
        "DocumentGUID", F.col("labels").alias("labels_after"), F.col("present").alias("in_b")
    )
    j = before.join(after, "DocumentGUID", "full")
    change = (
        F.when(F.col("in_a").isNull(), "new")
        .when(F.col("in_b").isNull(), "gone")
        .when(F.col("labels_before") != F.col("labels_after"), "changed")
        .otherwise("same")
    )
    return j.select("DocumentGUID", change.alias("change"), "labels_before", "labels_after")


def notes_without_attending_signer(activity: DataFrame) -> DataFrame:
    """Notes none of whose window changes came from a rostered attending."""
    g = activity.groupBy("DocumentGUID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("Division").alias("_with_division"),
        F.min("Attending_ID").alias("Attending_ID"),
    )
    return g.where(F.col("_with_division") == 0).select("DocumentGUID", "n_rows", "Attending_ID")


def _attending_changes(t, clock: RunClock, notes: DataFrame, upper: Column) -> DataFrame:
    """Change-log rows up to ``upper`` by rostered attendings on the given
    notes (matching patient and archive type)."""
    attendings = rostered_guids(t, clock, clock.settings.attending_occupation)
    h = t.document_history.where(F.col("HistoryDtm") <= upper)
    h = h.join(attendings, h["UserGUID"] == attendings["GUID"], "left_semi")
    return h.join(
        notes,
        (h["ClientDocGUID"] == notes["n_GUID"])
        & (h["ClientGUID"] == notes["n_ClientGUID"])
        & (h["ArcType"] == notes["n_ArcType"]),
        "left_semi",
    )


def _resident_notes_first_change(t, clock: RunClock) -> DataFrame:
    """Resident-authored notes with the first change by a rostered attending,
    over the whole change log (null: none).

    The log is cut to one row per note before it meets the notes, so a note
    with many changes never moves whole.
    """
    residents = rostered_guids(t, clock, clock.settings.resident_occupation)
    attendings = rostered_guids(t, clock, clock.settings.attending_occupation)
    h, d = t.document_history, t.client_document
    first = (
        h.join(attendings, h["UserGUID"] == attendings["GUID"], "left_semi")
        .groupBy(F.col("ClientDocGUID").alias("h_Doc"), F.col("ClientGUID").alias("h_Client"), F.col("ArcType").alias("h_ArcType"))
        .agg(F.min("HistoryDtm").alias("first_attending_change"))
    )
    notes = d.where(F.col("AuthoredDtm").isNotNull()).join(
        residents, d["AuthoredProviderGUID"] == residents["GUID"], "left_semi"
    )
    same_note = (
        (notes["GUID"] == first["h_Doc"]) & (notes["ClientGUID"] == first["h_Client"]) & (notes["ArcType"] == first["h_ArcType"])
    )
    return notes.join(first, same_note, "left").select(
        F.col("GUID").alias("DocumentGUID"), "AuthoredProviderGUID", "AuthoredDtm", "first_attending_change",
        hours_between("first_attending_change", "AuthoredDtm").alias("latency_hours"),
    )


def attending_cosign_latency(t, clock: RunClock) -> DataFrame:
    """For resident-authored notes: hours from authoring to the first change
    by a rostered attending, over the whole change log."""
    notes = _resident_notes_first_change(t, clock)
    return notes.where(F.col("first_attending_change").isNotNull()).drop("AuthoredProviderGUID")


def unsigned_resident_notes(t, clock: RunClock) -> DataFrame:
    """Eligible resident-authored notes no rostered attending has changed up
    to the run instant, with their age in whole days."""
    as_of = clock.as_of(clock.single_day())
    residents = rostered_guids(t, clock, clock.settings.resident_occupation)
    notes = eligible_recent_notes(t, clock)
    notes = notes.join(residents, notes["AuthoredProviderGUID"] == residents["GUID"], "left_semi")
    keyed = notes.select(
        F.col("GUID").alias("n_GUID"), F.col("ClientGUID").alias("n_ClientGUID"),
        F.col("ArcType").alias("n_ArcType"), "AuthoredProviderGUID", "AuthoredDtm",
    )
    signed = _attending_changes(t, clock, keyed, upper=as_of).select(
        F.col("ClientDocGUID").alias("s_Doc")
    )
    unsigned = keyed.join(signed, keyed["n_GUID"] == signed["s_Doc"], "left_anti")
    age = F.floor(seconds_between(as_of, "AuthoredDtm") / F.lit(86400)).cast("int")
    return unsigned.select(
        F.col("n_GUID").alias("DocumentGUID"), "AuthoredProviderGUID", "AuthoredDtm",
        age.alias("age_days"),
    )


def observation_coverage_by_note_type(t, clock: RunClock) -> DataFrame:
    """Per note type: eligible notes, those attested and those with a service."""
    cutoff = clock.lookback(clock.single_day())
    eligible = t.client_document.where(note_is_eligible(cutoff, clock.settings))
    keys = ["ClientGUID", "ChartGUID", "DocumentGUID"]
    notes = with_note_type(eligible, t).withColumnRenamed("GUID", "DocumentGUID").select(*keys, "Note_Type")
    observed = observation_summary(t, notes.select(*keys), keys, cutoff, None, clock.settings)
    return notes.join(observed, keys, "left").groupBy("Note_Type").agg(
        F.count(F.lit(1)).alias("n_notes"),
        F.count(F.when(F.col("attested"), 1)).alias("n_attested"),
        F.count("Service").alias("n_service"),
    )


def note_type_distribution(t, clock: RunClock) -> DataFrame:
    """Distinct notes changed in the window per note type and entry type."""
    changed = clock.restrict_days(t.document_history).select(
        F.col("ClientDocGUID").alias("h_Doc")
    )
    types = note_type_resolution(t)
    d = t.client_document.select(F.col("GUID").alias("DocumentGUID"), "EntryType")
    j = d.join(changed, d["DocumentGUID"] == changed["h_Doc"], "left_semi").join(types, "DocumentGUID")
    return j.groupBy("Note_Type", "EntryType").agg(F.count_distinct("DocumentGUID").alias("n_notes"))


def resident_cosign_sla(t, clock: RunClock) -> DataFrame:
    """Per author division and week of authoring: resident-authored notes and
    how many a rostered attending first changed within 24, 48 and 72 hours
    (``n_never``: no attending change at all).  Weeks start on Monday."""
    notes = _resident_notes_first_change(t, clock)
    div = user_divisions(t, clock).select(F.col("GUID").alias("_author"), "Division")
    j = notes.join(div, notes["AuthoredProviderGUID"] == div["_author"], "left")
    # The Monday on or before the authoring date.
    week = F.next_day(F.date_sub(F.to_date("AuthoredDtm"), 7), "Mon")

    def within(hours: int):
        return F.count(F.when(F.col("latency_hours") <= hours, 1))

    return j.groupBy("Division", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_notes"),
        within(24).alias("n_within_24h"),
        within(48).alias("n_within_48h"),
        within(72).alias("n_within_72h"),
        F.count(F.when(F.col("latency_hours").isNull(), 1)).alias("n_never"),
    )


def ready_visits_trend(backfill: DataFrame) -> DataFrame:
    """Per run day of a backfill: visits in that day's extract, and how many
    have every note's last status final or complete."""
    finished = F.col("Is_It_Finalized").isin(list(FINISHED_LABELS))
    per_visit = backfill.groupBy("run_day", "HQ_Visit_Number", "MRN").agg(
        F.count_distinct("DocumentGUID").alias("n_notes"),
        _notes_where(finished).alias("n_final"),
    )
    return per_visit.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count(F.when(F.col("n_notes") == F.col("n_final"), 1)).alias("n_ready"),
    )


def attending_signer_fallback_trend(backfill: DataFrame) -> DataFrame:
    """Per run day and note type: extract rows whose attending fell back to
    the author (no rostered attending signed, so the division is null), and
    the distinct notes among them, next to the day's totals."""
    fallback = F.col("Division").isNull()
    return backfill.groupBy("run_day", "Note_Type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(fallback, 1)).alias("n_fallback_rows"),
        F.count_distinct("DocumentGUID").alias("n_notes"),
        _notes_where(fallback).alias("n_fallback_notes"),
    )


def extract_rerun_drift(original: DataFrame, rerun: DataFrame) -> DataFrame:
    """Notes whose extract rows differ between two runs for the same day:
    rows only in the original run and rows only in the rerun (multiset
    differences of whole rows), per note."""
    only_original = original.exceptAll(rerun).groupBy("DocumentGUID").agg(
        F.count(F.lit(1)).alias("n_only_original")
    )
    only_rerun = rerun.exceptAll(original).groupBy("DocumentGUID").agg(
        F.count(F.lit(1)).alias("n_only_rerun")
    )
    in_original = original.select("DocumentGUID").distinct().withColumn("in_original", F.lit(True))
    in_rerun = rerun.select("DocumentGUID").distinct().withColumn("in_rerun", F.lit(True))
    diff = only_original.join(only_rerun, "DocumentGUID", "full")
    return (
        diff.join(in_original, "DocumentGUID", "left")
        .join(in_rerun, "DocumentGUID", "left")
        .select(
            "DocumentGUID",
            F.coalesce("in_original", F.lit(False)).alias("in_original"),
            F.coalesce("in_rerun", F.lit(False)).alias("in_rerun"),
            F.coalesce("n_only_original", F.lit(0)).cast("bigint").alias("n_only_original"),
            F.coalesce("n_only_rerun", F.lit(0)).cast("bigint").alias("n_only_rerun"),
        )
    )
