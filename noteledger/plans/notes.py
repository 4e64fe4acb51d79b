"""Eligibility of visits and notes, note-to-visit matching and note types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings
from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import first_non_null, fold_literal, fold_text, yes_no
from noteledger.operators.filters import open_or_recent
from noteledger.operators.joins import flag_exists, remap
from noteledger.plans.roster import is_occupation, provider_roster


def visit_is_open(settings: ExtractSettings = SETTINGS) -> Column:
    return fold_text("VisitStatus") == fold_literal(settings.open_visit_status)


def open_or_recent_visits(t, clock: RunClock) -> DataFrame:
    """Visits that are open, or discharged or closed after the lookback cutoff."""
    s = clock.settings
    cutoff = clock.lookback(clock.single_day())
    is_open = visit_is_open(s)
    return t.client_visit.where(
        open_or_recent(is_open, ["DischargeDtm", "CloseDtm"], cutoff)
    ).select(
        "GUID", "ClientGUID", "ChartGUID", "ArcType", "VisitStatus",
        F.coalesce(is_open, F.lit(False)).alias("open"),
    )


def note_is_eligible(cutoff: Column, settings: ExtractSettings = SETTINGS) -> Column:
    """Authored after the cutoff, not cancelled, of a reported entry type."""
    return (
        (F.col("AuthoredDtm") > cutoff)
        & (F.col("IsCanceled") == 0)
        & F.col("EntryType").isin(list(settings.entry_types))
    )


def eligible_recent_notes(t, clock: RunClock) -> DataFrame:
    cutoff = clock.lookback(clock.single_day())
    return t.client_document.where(note_is_eligible(cutoff, clock.settings)).select(
        "GUID", "ClientGUID", "ChartGUID", "ClientVisitGUID", "AuthoredProviderGUID",
        "ArcType", "AuthoredDtm",
    )


def visit_match_condition(d: DataFrame, v: DataFrame, settings: ExtractSettings = SETTINGS, d_prefix: str = "", v_prefix: str = "") -> Column:
    """A note belongs to a visit: same patient, chart and visit key, and the
    note's archive type equals the visit's after recoding 99 to 0."""
    return (
        (d[d_prefix + "ClientGUID"] == v[v_prefix + "ClientGUID"])
        & (d[d_prefix + "ChartGUID"] == v[v_prefix + "ChartGUID"])
        & (d[d_prefix + "ClientVisitGUID"] == v[v_prefix + "GUID"])
        & (d[d_prefix + "ArcType"] == remap(v[v_prefix + "ArcType"], settings.archive_remap))
    )


def visit_note_match(t, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Each note paired with its own visit."""
    d = t.client_document.select("GUID", "ClientGUID", "ChartGUID", "ClientVisitGUID", "ArcType")
    v = t.client_visit.select(
        F.col("GUID").alias("v_GUID"), F.col("ClientGUID").alias("v_ClientGUID"),
        F.col("ChartGUID").alias("v_ChartGUID"), F.col("ArcType").alias("v_ArcType"),
    )
    j = d.join(v, visit_match_condition(d, v, settings, "", "v_"))
    return j.select(
        F.col("GUID").alias("DocumentGUID"), F.col("v_GUID").alias("VisitGUID"),
        "ClientGUID", "ChartGUID", "ArcType",
    )


def active_categories(t) -> DataFrame:
    return t.review_category.where(F.col("Active") == 1).select(
        F.col("GUID").alias("c_GUID"), "SubCategoryName", "MasterCategoryName"
    )


def note_type_expr(document_name: str = "DocumentName") -> Column:
    return first_non_null("SubCategoryName", "MasterCategoryName", document_name)


def with_note_type(notes: DataFrame, t) -> DataFrame:
    """Add ``Document_Name_GUID`` and ``Note_Type`` to the notes that have a
    known note kind: the active category's sub-category, else its master
    category, else the note's name."""
    kinds = t.care_document_type.select(F.col("GUID").alias("Document_Name_GUID"), "DocReviewCategoryGUID")
    j = notes.join(kinds, notes["PatCareDocGUID"] == kinds["Document_Name_GUID"])
    cat = active_categories(t)
    j = j.join(cat, j["DocReviewCategoryGUID"] == cat["c_GUID"], "left")
    return j.select(*[notes[c] for c in notes.columns], "Document_Name_GUID", note_type_expr().alias("Note_Type"))


def note_type_resolution(t) -> DataFrame:
    """The displayed type of every note that has a known note kind."""
    return with_note_type(t.client_document, t).select(
        F.col("GUID").alias("DocumentGUID"), "Document_Name_GUID", "Note_Type"
    )


def rostered_guids(t, clock: RunClock, occupation: str) -> DataFrame:
    """Distinct GUIDs of roster rows whose occupation folds to ``occupation``."""
    r = provider_roster(t, clock)
    return r.where(is_occupation("OccupationCode", occupation)).select("GUID").distinct()


def resident_authored_notes(t, clock: RunClock) -> DataFrame:
    """Eligible notes flagged by whether the author is a rostered resident."""
    notes = eligible_recent_notes(t, clock).select(
        F.col("GUID").alias("DocumentGUID"), "AuthoredProviderGUID"
    )
    residents = rostered_guids(t, clock, clock.settings.resident_occupation)
    j = flag_exists(notes, residents, [("AuthoredProviderGUID", "GUID")], "by_resident")
    return j.select(
        "DocumentGUID", "AuthoredProviderGUID",
        yes_no(F.col("by_resident")).alias("Resident_Involvement"),
    )
