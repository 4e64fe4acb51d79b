"""Data-quality reports: rows the daily extract cannot use, and why.

Each report tests one join of the extract and names the first rule that
fails, so the counts add up and a row is blamed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.functions.clock import RunClock
from noteledger.plans.notes import note_is_eligible, open_or_recent_visits, visit_match_condition
from noteledger.plans.roster import provider_roster


def note_visit_key_mismatch(t) -> DataFrame:
    """Notes whose visit is missing or disagrees on patient or chart."""
    d = t.client_document.where(F.col("ClientVisitGUID").isNotNull()).select(
        "GUID", "ClientVisitGUID", "ClientGUID", "ChartGUID"
    )
    v = t.client_visit.select(
        F.col("GUID").alias("v_GUID"), F.col("ClientGUID").alias("v_ClientGUID"),
        F.col("ChartGUID").alias("v_ChartGUID"),
    )
    j = d.join(v, d["ClientVisitGUID"] == v["v_GUID"], "left")
    issue = (
        F.when(F.col("v_GUID").isNull(), "missing_visit")
        .when(~F.col("v_ClientGUID").eqNullSafe(F.col("ClientGUID")), "patient")
        .when(~F.col("v_ChartGUID").eqNullSafe(F.col("ChartGUID")), "chart")
    )
    return j.select(
        F.col("GUID").alias("DocumentGUID"), "ClientVisitGUID", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def orphan_observations(t) -> DataFrame:
    """Observations not owned by a note, or disagreeing with it on patient or
    chart."""
    o = t.observation_param.select("ObservationGUID", "OwnerGUID", "ClientGUID", "ChartGUID")
    d = t.client_document.select(
        F.col("GUID").alias("d_GUID"), F.col("ClientGUID").alias("d_ClientGUID"),
        F.col("ChartGUID").alias("d_ChartGUID"),
    )
    j = o.join(d, o["OwnerGUID"] == d["d_GUID"], "left")
    issue = (
        F.when(F.col("d_GUID").isNull(), "no_note")
        .when(~F.col("d_ClientGUID").eqNullSafe(F.col("ClientGUID")), "patient")
        .when(~F.col("d_ChartGUID").eqNullSafe(F.col("ChartGUID")), "chart")
    )
    return j.select("ObservationGUID", "OwnerGUID", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def inactive_category_fallbacks(t) -> DataFrame:
    """Note kinds whose review category is missing, unknown or inactive, so
    the extract falls back to the note's own name."""
    k = t.care_document_type
    c = t.review_category.select(F.col("GUID").alias("c_GUID"), F.col("Active").alias("c_Active"))
    j = k.join(c, k["DocReviewCategoryGUID"] == c["c_GUID"], "left")
    reason = (
        F.when(F.col("DocReviewCategoryGUID").isNull(), "no_category")
        .when(F.col("c_GUID").isNull(), "unknown_category")
        .when(~F.coalesce(F.col("c_Active") == 1, F.lit(False)), "inactive")
    )
    return j.select(F.col("GUID").alias("Document_Name_GUID"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def notes_missing_document_type(t, clock: RunClock) -> DataFrame:
    """Eligible notes changed in the window whose note kind is unknown."""
    cutoff = clock.lookback(clock.single_day())
    d = t.client_document.where(note_is_eligible(cutoff, clock.settings)).select(
        F.col("GUID").alias("DocumentGUID"), "PatCareDocGUID", "DocumentName"
    )
    kinds = t.care_document_type.select(F.col("GUID").alias("k_GUID"))
    changed = clock.restrict_days(t.document_history).select(F.col("ClientDocGUID").alias("h_Doc"))
    d = d.join(kinds, d["PatCareDocGUID"] == kinds["k_GUID"], "left_anti")
    return d.join(changed, d["DocumentGUID"] == changed["h_Doc"], "left_semi")


def unmatched_history_rows(t, clock: RunClock) -> DataFrame:
    """Window changes counted by the first reason the extract cannot use
    them ('used' when none applies)."""
    s = clock.settings
    run_day = clock.single_day()
    cutoff = clock.lookback(run_day)
    h = clock.restrict_days(t.document_history).select(
        F.col("ClientDocGUID"), F.col("ClientGUID").alias("h_ClientGUID"),
        F.col("ArcType").alias("h_ArcType"),
    )
    d = t.client_document.select(
        F.col("GUID").alias("d_GUID"), F.col("ClientGUID").alias("d_ClientGUID"),
        F.col("ChartGUID").alias("d_ChartGUID"), F.col("ClientVisitGUID").alias("d_ClientVisitGUID"),
        F.col("ArcType").alias("d_ArcType"), "PatCareDocGUID", "AuthoredProviderGUID",
        note_is_eligible(cutoff, s).alias("d_eligible"),
    )
    # The note's own visit, if it is open or recent (at most one: visit keys are unique).
    v = open_or_recent_visits(t, clock).select(
        F.col("GUID").alias("v_GUID"), F.col("ClientGUID").alias("v_ClientGUID"),
        F.col("ChartGUID").alias("v_ChartGUID"), F.col("ArcType").alias("v_ArcType"),
    )
    # Start from the window's changes, so that only their notes are looked up.
    j = h.join(d, h["ClientDocGUID"] == d["d_GUID"], "left")
    j = j.join(v, visit_match_condition(j, v, s, "d_", "v_"), "left")
    authors = provider_roster(t, clock).select(F.col("GUID").alias("a_GUID")).distinct()
    kinds = t.care_document_type.select(F.col("GUID").alias("k_GUID"))
    j = j.join(authors, j["AuthoredProviderGUID"] == authors["a_GUID"], "left")
    j = j.join(kinds, j["PatCareDocGUID"] == kinds["k_GUID"], "left")
    reason = (
        F.when(F.col("d_GUID").isNull(), "no_note")
        .when(
            ~F.col("d_ClientGUID").eqNullSafe(F.col("h_ClientGUID"))
            | ~F.col("d_ArcType").eqNullSafe(F.col("h_ArcType")),
            "key_mismatch",
        )
        .when(~F.coalesce(F.col("d_eligible"), F.lit(False)), "note_ineligible")
        .when(F.col("v_GUID").isNull(), "no_visit")
        .when(F.col("a_GUID").isNull(), "author_off_roster")
        .when(F.col("k_GUID").isNull(), "no_document_type")
        .otherwise("used")
    )
    return j.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
