"""Note activity of the reported day(s) and the latest status of each note.

``document_activity`` is the first result set of the daily report: every
change in the window to an eligible note written by a rostered author, with
visit, author, attending signer, resident flag, status label and division.
``latest_note_status`` keeps, per note on its visit, the rows with the latest
signing time.

Both take a ``RunClock``.  With a one-day clock every run parameter is a
literal (the history window reaches the Parquet scan); with a range clock each
row carries its ``run_day`` and the same plan yields every day of a backfill
with one scan of each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import date_lit, decode_status, first_non_null, replace_sentinel, yes_no
from noteledger.operators.filters import open_or_recent
from noteledger.operators.joins import remap
from noteledger.operators.reduce import distinct_rows, latest_per_key
from noteledger.plans.notes import active_categories, note_is_eligible, note_type_expr, visit_is_open
from noteledger.plans.roster import is_occupation, on_roster, roster_with_divisions

ACTIVITY_COLUMNS = [
    "DocumentGUID", "HQ_Visit_Number", "MRN", "Patient_Name", "Author_Date", "Signed_Date",
    "Date_Of_Service", "Note_Type", "Document", "Document_Name_GUID", "Authoring_Provider_ID",
    "Authoring_Provider", "Attending_ID", "Attending", "Resident_Involvement", "Is_It_Finalized",
    "Division", "ClientGUID", "ChartGUID", "clientvisitGUID", "AuthoredProviderGUID",
]

NOTE_KEYS = ["ClientGUID", "ChartGUID", "clientvisitGUID", "DocumentGUID"]


def within_lookback(clock: RunClock) -> Column:
    """Whether a change's note and visit are recent enough for its run."""
    cutoff = clock.lookback(F.col("run_day"))
    return (F.col("Author_Date") > cutoff) & (
        F.col("v_open")
        | F.coalesce(F.col("v_DischargeDtm") > cutoff, F.lit(False))
        | F.coalesce(F.col("v_CloseDtm") > cutoff, F.lit(False))
    )


def changes_in_window(t, clock: RunClock) -> DataFrame:
    return clock.restrict_days(t.document_history).select(
        F.col("ClientGUID").alias("h_ClientGUID"),
        F.col("ClientDocGUID").alias("h_DocGUID"),
        F.col("UserGUID").alias("h_UserGUID"),
        F.col("CreatedWhen").alias("Signed_Date"),
        F.col("ArcType").alias("h_ArcType"),
        F.col("DocumentStatusType"),
        clock.run_day(F.col("HistoryDtm")).alias("run_day"),
    )


def notes_of_run(t, clock: RunClock) -> DataFrame:
    """Notes that are eligible on at least one of the run's days."""
    return t.client_document.where(note_is_eligible(clock.earliest_lookback(), clock.settings)).select(
        F.col("GUID").alias("DocumentGUID"),
        F.col("ClientGUID").alias("d_ClientGUID"),
        F.col("ChartGUID").alias("d_ChartGUID"),
        F.col("ClientVisitGUID").alias("d_VisitGUID"),
        F.col("PatCareDocGUID").alias("d_KindGUID"),
        F.col("AuthoredProviderGUID"),
        F.col("DocumentName").alias("Document"),
        F.col("AuthoredDtm").alias("Author_Date"),
        F.col("ServiceDtmUTC").cast("timestamp_ntz").alias("Date_Of_Service"),
        F.col("ArcType").alias("d_ArcType"),
    )


def visits_of_run(t, clock: RunClock) -> DataFrame:
    """Visits that are recent enough on at least one of the run's days."""
    s = clock.settings
    return t.client_visit.where(
        open_or_recent(visit_is_open(s), ["DischargeDtm", "CloseDtm"], clock.earliest_lookback())
    ).select(
        F.col("GUID").alias("clientvisitGUID"),
        F.col("ClientGUID"),
        F.col("ChartGUID"),
        F.col("VisitIDCode").alias("HQ_Visit_Number"),
        F.col("IDCode").alias("MRN"),
        F.col("ClientDisplayName").alias("Patient_Name"),
        remap(F.col("ArcType"), s.archive_remap).alias("v_ArcType"),
        F.coalesce(visit_is_open(s), F.lit(False)).alias("v_open"),
        F.col("DischargeDtm").alias("v_DischargeDtm"),
        F.col("CloseDtm").alias("v_CloseDtm"),
    )


def on_own_visit(notes: DataFrame, v: DataFrame) -> Column:
    return (
        (notes["d_VisitGUID"] == v["clientvisitGUID"])
        & (notes["d_ClientGUID"] == v["ClientGUID"])
        & (notes["d_ChartGUID"] == v["ChartGUID"])
        & (notes["d_ArcType"] == v["v_ArcType"])
    )


def note_kinds(t) -> DataFrame:
    return t.care_document_type.select(F.col("GUID").alias("Document_Name_GUID"), "DocReviewCategoryGUID")


def note_changes(t, clock: RunClock) -> DataFrame:
    """Every change in the window to an eligible note, with note and visit."""
    h, d, v, kinds = changes_in_window(t, clock), notes_of_run(t, clock), visits_of_run(t, clock), note_kinds(t)

    # The one-day change log drives the plan: join it to its notes first.
    j = h.join(
        d,
        (h["h_DocGUID"] == d["DocumentGUID"])
        & (h["h_ClientGUID"] == d["d_ClientGUID"])
        & (h["h_ArcType"] == d["d_ArcType"]),
    ).where(F.col("Author_Date") > clock.lookback(F.col("run_day")))
    j = j.join(v, on_own_visit(j, v))
    j = j.where(within_lookback(clock)).join(kinds, j["d_KindGUID"] == kinds["Document_Name_GUID"])
    return j.drop("h_ClientGUID", "h_DocGUID", "h_ArcType", "d_ClientGUID", "d_ChartGUID", "d_VisitGUID", "d_ArcType", "d_KindGUID", "v_ArcType")


def activity_rows(t, clock: RunClock, changes: DataFrame | None = None) -> DataFrame:
    """Result set 1 plus the ``run_day`` each row reports on.  ``changes`` gives
    the run's ``note_changes``, if a caller has them."""
    author, signer = authors_and_signers(t, clock)
    j = note_changes(t, clock) if changes is None else changes
    j = j.join(
        author, (j["AuthoredProviderGUID"] == author["a_GUID"]) & on_roster(author, clock, j["run_day"], "a_")
    )
    j = j.join(
        signer, (j["h_UserGUID"] == signer["s_GUID"]) & on_roster(signer, clock, j["run_day"], "s_"), "left"
    )
    cat = active_categories(t)
    j = j.join(cat, j["DocReviewCategoryGUID"] == cat["c_GUID"], "left")
    return reported(j.withColumn("Note_Type", note_type_expr("Document")), clock)


def authors_and_signers(t, clock: RunClock) -> tuple[DataFrame, DataFrame]:
    """The roster as authors (columns under ``a_``) and, its attendings only, as
    signers (``s_``)."""
    # Divisions join the small roster, never the changes.
    people = roster_with_divisions(t, clock)
    author = people.select(*[F.col(c).alias("a_" + c) for c in people.columns])
    signer = people.where(is_occupation("OccupationCode", clock.settings.attending_occupation)).select(
        *[F.col(c).alias("s_" + c) for c in people.columns]
    )
    return author, signer


def reported(j: DataFrame, clock: RunClock, *more: str) -> DataFrame:
    """The report's columns (and ``more``) of changes that were joined to note,
    visit, author and signer."""
    s = clock.settings
    has_signer = F.col("s_GUID").isNotNull()
    return j.select(
        "run_day",
        "DocumentGUID", "HQ_Visit_Number", "MRN", "Patient_Name", "Author_Date", "Signed_Date",
        "Date_Of_Service",
        "Note_Type", "Document", "Document_Name_GUID", F.col("a_IDCode").alias("Authoring_Provider_ID"),
        F.col("a_DisplayName").alias("Authoring_Provider"),
        first_non_null("s_IDCode", "a_IDCode").alias("Attending_ID"),
        first_non_null("s_DisplayName", "a_DisplayName").alias("Attending"),
        yes_no(is_occupation("a_OccupationCode", s.resident_occupation)).alias("Resident_Involvement"),
        decode_status("DocumentStatusType", s).alias("Is_It_Finalized"),
        F.when(has_signer, replace_sentinel("s_Division", s.no_division, "a_Division"))
        .alias("Division"),
        "ClientGUID", "ChartGUID", "clientvisitGUID", "AuthoredProviderGUID", *more,
    )


def document_activity(t, clock: RunClock) -> DataFrame:
    """Result set 1: every change in the window to an eligible note."""
    return activity_rows(t, clock).select(*ACTIVITY_COLUMNS)


def latest_rows(activity: DataFrame) -> DataFrame:
    """Per run day and note on its visit, the rows with the greatest non-null
    ``Signed_Date`` (ties kept), then whole-row de-duplication."""
    keys = (["run_day"] if "run_day" in activity.columns else []) + NOTE_KEYS
    return distinct_rows(latest_per_key(activity, keys, "Signed_Date"))


def latest_rows_of_range(t, clock: RunClock, about_notes: DataFrame) -> DataFrame:
    """``latest_rows`` of a range of days, without moving whole rows once a change.

    Notes get their visit, type and author once, and ``about_notes`` (by
    ``o_ClientGUID``, ``o_ChartGUID`` and ``OwnerGUID``), whose other columns are
    kept.  Of the changes, only the latest of each note and day meet them.  Both
    sides lie by ``DocumentGUID``, the only key that joins them, so all that
    follows needs no further shuffle; other keys are compared as bounds.
    """
    def same(a: Column, b: Column) -> Column:
        return a.between(b, b)

    runs, (author, signer) = clock.runs, authors_and_signers(t, clock)
    first, last = date_lit(runs.first_day), date_lit(runs.last_day)
    after, until = author["a_valid_after"], author["a_valid_until"]
    author = author.where(
        clock.account_valid(author["a_AccountExpiryDtm"], first)
        & (after.isNull() | (after <= clock.as_of(last, "membership"))) & (until.isNull() | (until > clock.as_of(first, "membership")))
    )
    kinds, cat, v = note_kinds(t), active_categories(t), visits_of_run(t, clock)
    notes = notes_of_run(t, clock)
    notes = notes.join(author, notes["AuthoredProviderGUID"] == author["a_GUID"])
    notes = notes.join(v, on_own_visit(notes, v))
    notes = notes.join(kinds, notes["d_KindGUID"] == kinds["Document_Name_GUID"])
    notes = notes.join(cat, notes["DocReviewCategoryGUID"] == cat["c_GUID"], "left").withColumn("Note_Type", note_type_expr("Document"))
    notes = notes.drop("d_ChartGUID", "d_VisitGUID", "d_KindGUID", "v_ArcType", "a_GUID", "DocReviewCategoryGUID", *cat.columns)
    notes = notes.join(
        about_notes,
        (notes["DocumentGUID"] == about_notes["OwnerGUID"])
        & same(notes["ClientGUID"], about_notes["o_ClientGUID"]) & same(notes["ChartGUID"], about_notes["o_ChartGUID"]),
        "left",
    )

    h = latest_per_key(changes_in_window(t, clock), ["run_day", "h_DocGUID", "h_ClientGUID", "h_ArcType"], "Signed_Date")
    h = h.join(signer, (h["h_UserGUID"] == signer["s_GUID"]) & on_roster(signer, clock, h["run_day"], "s_"), "left")
    h = h.drop("h_UserGUID", "s_OccupationCode", "s_AccountExpiryDtm", "s_valid_after", "s_valid_until")
    j = h.join(
        notes,
        (h["h_DocGUID"] == notes["DocumentGUID"])
        & same(h["h_ClientGUID"], notes["d_ClientGUID"]) & same(h["h_ArcType"], notes["d_ArcType"]),
    ).where(within_lookback(clock))
    j = j.where(on_roster(j, clock, F.col("run_day"), "a_"))
    more = [c for c in about_notes.columns if c not in ("o_ClientGUID", "o_ChartGUID", "OwnerGUID")]
    # Repeated keys can give a note several latest changes a day.
    return latest_per_key(reported(j, clock, *more), ["run_day", *NOTE_KEYS], "Signed_Date")


def latest_note_status(t, clock: RunClock) -> DataFrame:
    return latest_rows(activity_rows(t, clock)).select(*ACTIVITY_COLUMNS)
