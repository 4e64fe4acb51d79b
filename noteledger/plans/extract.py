"""The daily note extract and its backfill over a range of days.

The extract is the second result set of the daily report: the latest status
of each eligible note changed on the reported day, enriched with attestation
and service, stamped with the window bounds, de-duplicated and ordered for the
coding reviewers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import fold_text
from noteledger.operators.reduce import distinct_rows, sort_rows
from noteledger.plans.activity import activity_rows, latest_rows, latest_rows_of_range
from noteledger.plans.observations import enrich_with_observations, observation_periods, observed_at

Stage = Callable[[DataFrame], DataFrame]

EXTRACT_COLUMNS = [
    "DocumentGUID", "HQ_Visit_Number", "MRN", "Patient_Name", "Author_Date", "Signed_Date",
    "Date_Of_Service", "Note_Type", "Document", "Document_Name_GUID", "Authoring_Provider_ID",
    "Authoring_Provider", "Attending_ID", "Attending", "Resident_Involvement", "Is_It_Finalized",
    "Attestation_Present", "Service", "FromDate", "ToDate", "Division",
]

ENRICHED_COLUMNS = [
    "DocumentGUID", "HQ_Visit_Number", "MRN", "Patient_Name", "Author_Date", "Signed_Date",
    "Date_Of_Service", "Note_Type", "Document", "Document_Name_GUID", "Authoring_Provider_ID",
    "Authoring_Provider", "Attending_ID", "Attending", "Resident_Involvement", "Is_It_Finalized",
    "Division", "ClientGUID", "ChartGUID", "clientvisitGUID", "AuthoredProviderGUID",
    "Attestation_Present", "Service",
]


def enriched_rows(t, clock: RunClock, stage: Stage | None = None, activity: DataFrame | None = None) -> DataFrame:
    """Latest-status rows with attestation and service, keeping ``run_day``.

    The latest rows feed both the observation lookup (their distinct note
    keys) and the final join; ``stage`` (for example a table written to the
    shared work folder) materialises them once so the activity plan is not
    computed twice.  ``activity`` gives the run's activity rows, if a caller
    has them.
    """
    latest = latest_rows(activity_rows(t, clock) if activity is None else activity)
    if stage is not None:
        latest = stage(latest)
    return enrich_with_observations(latest, t, clock)


def note_observation_enrichment(t, clock: RunClock, stage: Stage | None = None) -> DataFrame:
    return enriched_rows(t, clock, stage).select(*ENRICHED_COLUMNS)


def extract_rows(t, clock: RunClock, stage: Stage | None = None, activity: DataFrame | None = None) -> DataFrame:
    """Distinct extract rows of every run day, with ``run_day``; unordered."""
    return _delivered(enriched_rows(t, clock, stage, activity), clock)


def _delivered(e: DataFrame, clock: RunClock) -> DataFrame:
    e = e.withColumn("FromDate", clock.window_start(F.col("run_day"))).withColumn(
        "ToDate", clock.window_end(F.col("run_day"))
    )
    return distinct_rows(e.select(*EXTRACT_COLUMNS, "run_day"))


def extract_order() -> list:
    """Delivery order: folded patient name, folded note type, service date,
    note key."""
    return [
        fold_text("Patient_Name"),
        fold_text("Note_Type"),
        F.col("Date_Of_Service"),
        F.col("DocumentGUID"),
    ]


def daily_note_extract(t, clock: RunClock, stage: Stage | None = None) -> DataFrame:
    """The extract of one day, ordered by folded patient name, folded note
    type, service date and note key (ascending, nulls first)."""
    if not clock.runs.single:
        raise ValueError("daily_note_extract reports on one day; use extract_backfill")
    return sort_rows(extract_rows(t, clock, stage).select(*EXTRACT_COLUMNS), extract_order())


def extract_backfill(t, clock: RunClock, stage: Stage | None = None) -> DataFrame:
    """The extract of every day of the clock's range, with ``run_day``; one plan
    and one scan of each table for the whole range."""
    if clock.runs.single:
        return extract_rows(t, clock, stage).select(*EXTRACT_COLUMNS, "run_day")
    rows = latest_rows_of_range(t, clock, observation_periods(t, clock))
    return _delivered(observed_at(rows, clock), clock)
