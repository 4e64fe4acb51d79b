"""One entry point per report: ``name(spark, tables_dir) -> DataFrame``.

Each reads the source tables of ``tables_dir`` with declared schemas.  Reports
at one instant take it as ``as_of``, those over a range its first and last day.  Jobs that publish data (the daily extract,
the backfill, the merged history, the validated history, the day layout and
the roster snapshots) write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from noteledger.config import DEFAULT_AS_OF, SETTINGS, ExtractSettings, RunDays
from noteledger.functions.clock import RunClock, clock_for
from noteledger.operators.reduce import sort_rows
from noteledger.plans import activity, coding, drift, extract, handoff, history, notes, observations, patients, quality, reports, research, roster, sessions, sketches
from noteledger.plans.extract import EXTRACT_COLUMNS, extract_order
from noteledger.sources.daytable import confirm_days, days_by_inputs, days_made_from, loaded_days, read_days, replace_days
from noteledger.sources.sinks import checkpoint_stage, overwrite_day, temporary_stages, workspace_dir
from noteledger.sources.tables import Tables
from noteledger.sources.versions import affected_days, source_files

BACKFILL_FIRST_DAY = date(2026, 1, 2)
BACKFILL_LAST_DAY = date(2026, 3, 1)
REPORT_WINDOW = datetime(2026, 2, 20, 1, 47), datetime(2026, 2, 20, 17, 49, 59, 997000)
RUN_TIME = time(6)
#: First instant of the change log.
LOG_START = datetime(2026, 1, 1)
ROSTER_AS_OF_A = datetime(2026, 2, 1, 6, 0, 0)
ROSTER_AS_OF_B = DEFAULT_AS_OF
DAY_OVER_DAY = date(2026, 3, 1)
RERUN_DAY = date(2026, 2, 22)
RERUN_DELAY_DAYS = 7
#: Secret of research copies that are given none.  Only this process knows it, so
#: their stand-ins can't be linked to those of other runs.
PASSING_SECRET = secrets.token_bytes(32)


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _work(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Work folder of ``job`` for one source folder (stable across runs, so
    reruns exercise the jobs' idempotency)."""
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return workspace_dir(spark, os.path.join(job, key))


# --- publishing jobs -------------------------------------------------------

def extract_schema() -> StructType:
    ddl = (
        "DocumentGUID bigint, HQ_Visit_Number string, MRN string, Patient_Name string, "
        "Author_Date timestamp_ntz, Signed_Date timestamp_ntz, Date_Of_Service timestamp_ntz, "
        "Note_Type string, Document string, Document_Name_GUID bigint, "
        "Authoring_Provider_ID string, Authoring_Provider string, Attending_ID string, "
        "Attending string, Resident_Involvement string, Is_It_Finalized string, "
        "Attestation_Present string, Service string, FromDate timestamp_ntz, "
        "ToDate timestamp_ntz, Division string"
    )
    return StructType.fromDDL(ddl)


def publish_daily_extract(t: Tables, out_dir: str, as_of: datetime | None = None) -> str:
    """Compute the extract for ``as_of`` and replace its day's partition
    ``<out_dir>/run_day=<day>`` (also when the extract is empty).  Rows are
    written in the delivery order (range-partitioned files in sequence)."""
    clock = clock_for(as_of)
    with temporary_stages(t.spark):
        rows = extract.daily_note_extract(t, clock, checkpoint_stage(t.spark))
        return overwrite_day(rows, out_dir, "run_day", clock.runs.first_day.isoformat())


def read_daily_extract(spark: SparkSession, out_dir: str, day: date) -> DataFrame:
    path = os.path.join(out_dir, f"run_day={day.isoformat()}")
    return sort_rows(spark.read.schema(extract_schema()).parquet(path), extract_order())


def publish_report(t: Tables, out_dir: str, as_of: datetime | None = None, window: tuple[datetime, datetime] | None = None) -> tuple[str, str]:
    """Publish both result sets of one run: the note activity and the extract.

    The extract is derived from the activity rows as written, so both show
    the same state of the tables.  ``window`` replaces the day before
    ``as_of``; expiries and lookbacks still count from ``as_of``.  Returns the
    folders of the two sets.
    """
    clock = RunClock(RunDays.for_as_of(as_of, window))
    sets = os.path.join(out_dir, "activity"), os.path.join(out_dir, "extract")
    with temporary_stages(t.spark):
        stage = checkpoint_stage(t.spark)
        rows = stage(activity.activity_rows(t, clock))
        rows.select(*activity.ACTIVITY_COLUMNS).write.mode("overwrite").parquet(sets[0])
        delivered = extract.extract_rows(t, clock, stage, rows).select(*EXTRACT_COLUMNS)
        sort_rows(delivered, extract_order()).write.mode("overwrite").parquet(sets[1])
    return sets


def load_extract_days(rows: DataFrame, table_dir: str, days: list[date]) -> None:
    """Load published extract rows of ``days`` into a lasting table, replacing
    what those days held before; all of them change at once.  Published rows lie
    by day, so they are copied without a shuffle."""
    replace_days(rows.select(*EXTRACT_COLUMNS, F.col("run_day").alias("day")), table_dir, days, None)


def read_extract_days(spark: SparkSession, table_dir: str, days: list[date] | None = None) -> DataFrame:
    return read_days(spark, table_dir, extract_schema(), days).withColumnRenamed("day", "run_day")


def apply_corrections(corrections: DataFrame, table_dir: str) -> None:
    """Replace the corrected notes' rows in a table of extract days.  Applying
    the same corrections again changes nothing."""
    fixed = corrections.select(*EXTRACT_COLUMNS, "run_day")
    days = [r["run_day"] for r in fixed.select("run_day").distinct().collect()]
    kept = read_extract_days(fixed.sparkSession, table_dir, days).join(fixed, ["run_day", "DocumentGUID"], "left_anti")
    load_extract_days(kept.unionByName(fixed), table_dir, days)


def _confirm_unaffected(t: Tables, out_dir: str, runs: RunDays, settings: ExtractSettings) -> str:
    """Name what days are now made from: the run time, its delay and the settings,
    and the version of the source files.

    Loaded days that were made from the same but for some new files are recorded
    under the new name, unless those files may affect them.
    """
    files, version = source_files(t), (0, None)
    if files is not None:
        files = checkpoint_stage(t.spark)(files)
        hashed = F.xxhash64(*files.columns).cast("decimal(38,0)")
        version = tuple(files.agg(F.count("*"), F.sum(hashed)).first())
    settled = hashlib.sha1(repr((runs.run_time, runs.rerun_delay_days, settings)).encode()).hexdigest()
    inputs = f"{settled}-{hashlib.sha1(repr(version).encode()).hexdigest()}"
    earlier = days_by_inputs(t.spark, out_dir)
    if files is None or inputs in earlier:
        return inputs
    versions = os.path.join(out_dir, "files")
    files.write.mode("overwrite").parquet(os.path.join(versions, inputs))
    for name, days in earlier.items():
        if name and name.startswith(settled):
            before = t.spark.read.schema(files.schema).parquet(os.path.join(versions, name))
            affected = affected_days(t, before, files)
            if affected is not None:
                confirm_days(t.spark, out_dir, days - affected, inputs)
    return inputs


def run_extract_backfill(t: Tables, out_dir: str, runs: RunDays, chunk_days: int = 64, recompute: bool = False, settings: ExtractSettings = SETTINGS) -> list[date]:
    """Produce the extract for every day of ``runs``, one partition per day.

    Days are computed in chunks of ``chunk_days`` with one plan per chunk, and
    each chunk is one load: its days change all at once, together with the
    record of their inputs.  A rerun after a stop computes only days that were
    not loaded, whose run time or settings were others, or that new rows of the
    source tables may affect (every day when ``recompute``).  Returns the days computed.
    """
    with temporary_stages(t.spark):
        inputs = _confirm_unaffected(t, out_dir, runs, settings)
    done = set() if recompute else days_made_from(t.spark, out_dir, inputs)
    computed: list[date] = []
    for part in runs.subset([d for d in runs.days() if d not in done]):
        for start in range(0, len(part.days()), chunk_days):
            days = part.days()[start:start + chunk_days]
            chunk = RunDays(days[0], days[-1], runs.run_time, runs.rerun_delay_days)
            with temporary_stages(t.spark):
                rows = extract.extract_backfill(t, RunClock(chunk, settings), checkpoint_stage(t.spark))
                # Unlike a range, this needs no second pass over the plan for a sample.
                by_day = rows.withColumnRenamed("run_day", "day").hint("rebalance", F.col("day"))
                replace_days(by_day, out_dir, days, None, inputs)
            computed.extend(days)
    return computed


def read_backfill(spark: SparkSession, out_dir: str, runs: RunDays) -> DataFrame:
    return read_extract_days(spark, out_dir, runs.days())


def hand_over(documents: DataFrame, rows: DataFrame, table_dir: str, days: list[date]) -> None:
    """Load the coding system's messages for those of ``days`` that have none yet.

    The lasting table also keeps each visit's package, from which the next run
    goes on.  A run is one load: a stop leaves all of its messages or none.  Days
    handed over stay as they are, so new days must come after them.
    """
    spark, done = rows.sparkSession, loaded_days(rows.sparkSession, table_dir)
    due = sorted(set(days) - done)
    if not due:
        return
    if done and due[0] < max(done):
        raise ValueError(f"{due[0]} lies before {max(done)}, which was handed over already")
    packages = handoff.visit_packages(documents, rows.where(F.col("run_day").isin(due)), _packages(spark, table_dir), due[0])
    replace_days(packages.withColumnRenamed("run_day", "day"), table_dir, due, "VisitGUID")


def _packages(spark: SparkSession, table_dir: str, days: list[date] | None = None) -> DataFrame:
    return read_days(spark, table_dir, StructType.fromDDL(handoff.PACKAGES), days).withColumnRenamed("day", "run_day")


def read_handoff(spark: SparkSession, table_dir: str, days: list[date] | None = None) -> DataFrame:
    """The messages for the coding system (of ``days``, if given)."""
    return handoff.messages(_packages(spark, table_dir, days))


# --- entry points ----------------------------------------------------------

def provider_roster(spark, tables_dir, as_of=None):
    return roster.provider_roster(_tables(spark, tables_dir), clock_for(as_of))


def user_divisions(spark, tables_dir, as_of=None):
    return roster.user_divisions(_tables(spark, tables_dir), clock_for(as_of))


def roster_attendings(spark, tables_dir, as_of=None):
    return roster.roster_attendings(_tables(spark, tables_dir), clock_for(as_of))


def roster_identifier_conflicts(spark, tables_dir, as_of=None):
    return roster.roster_identifier_conflicts(_tables(spark, tables_dir), clock_for(as_of))


def roster_change_log(spark, tables_dir, as_of_a=ROSTER_AS_OF_A, as_of_b=ROSTER_AS_OF_B):
    """Roster at two instants, written as dated snapshots, and their changes.
    Both come from one read of the tables."""
    t = _tables(spark, tables_dir)
    people = checkpoint_stage(spark)(roster.roster_timeline(t))
    out = _work(spark, "roster_snapshots", tables_dir)
    snapshots = []
    for as_of in (as_of_a, as_of_b):
        rows = roster.provider_roster(t, clock_for(as_of), people).distinct()
        path = overwrite_day(rows, out, "as_of", as_of.strftime("%Y-%m-%dT%H%M%S"))
        snapshots.append(spark.read.schema(rows.schema).parquet(path))
    return roster.roster_change_log(*snapshots)


def roster_history(spark, tables_dir, first=LOG_START, last=DEFAULT_AS_OF):
    """Write the roster's versions; ``roster.roster_as_known`` reads from them
    the roster of any instant between ``first`` and ``last``."""
    rows = roster.roster_history(_tables(spark, tables_dir), first, last)
    out = _work(spark, "roster_history", tables_dir)
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def document_activity(spark, tables_dir, as_of=None):
    return activity.document_activity(_tables(spark, tables_dir), clock_for(as_of))


def latest_note_status(spark, tables_dir, as_of=None):
    return activity.latest_note_status(_tables(spark, tables_dir), clock_for(as_of))


def note_observation_enrichment(spark, tables_dir, as_of=None):
    return extract.note_observation_enrichment(
        _tables(spark, tables_dir), clock_for(as_of), checkpoint_stage(spark)
    )


def daily_note_extract(spark, tables_dir, as_of=None):
    """Publish yesterday's extract partition and return it in delivery order."""
    t = _tables(spark, tables_dir)
    out = _work(spark, "daily_note_extract", tables_dir)
    publish_daily_extract(t, out, as_of)
    return read_daily_extract(spark, out, RunDays.for_as_of(as_of).first_day)


def extract_backfill_range(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY, run_time=RUN_TIME):
    """Publish (resumably) the extract of every day of a range."""
    return _published_backfill(spark, tables_dir, first_day, last_day, run_time)


def _published_backfill(spark: SparkSession, tables_dir: str, first: date, last: date, run_time: time = RUN_TIME) -> DataFrame:
    """The published extract of every day from ``first`` to ``last``: the
    resumable backfill computes only days not yet published, then the
    reports read the published partitions (pruned to the range)."""
    t = _tables(spark, tables_dir)
    out = _work(spark, "extract_backfill", tables_dir)
    runs = RunDays(first, last, run_time)
    run_extract_backfill(t, out, runs)
    return read_backfill(spark, out, runs)


def division_daily_volume(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    return reports.division_daily_volume(rows)


def attending_daily_workload(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    return reports.attending_daily_workload(rows)


def extract_day_over_day_changes(spark, tables_dir):
    rows = _published_backfill(spark, tables_dir, DAY_OVER_DAY - timedelta(days=1), DAY_OVER_DAY)
    return reports.extract_day_over_day_changes(rows, DAY_OVER_DAY)


def _extract(t: Tables, as_of: datetime | None) -> DataFrame:
    return extract.extract_rows(t, clock_for(as_of), checkpoint_stage(t.spark)).select(*EXTRACT_COLUMNS)


def visits_ready_for_coding(spark, tables_dir, as_of=None):
    return reports.visits_ready_for_coding(_extract(_tables(spark, tables_dir), as_of))


def daily_status_counts(spark, tables_dir, as_of=None):
    return reports.daily_status_counts(_extract(_tables(spark, tables_dir), as_of))


def resident_notes_without_attestation(spark, tables_dir, as_of=None):
    return reports.resident_notes_without_attestation(_extract(_tables(spark, tables_dir), as_of))


def notes_without_service(spark, tables_dir, as_of=None):
    return reports.notes_without_service(_extract(_tables(spark, tables_dir), as_of))


def service_division_matrix(spark, tables_dir, as_of=None):
    return reports.service_division_matrix(_extract(_tables(spark, tables_dir), as_of))


def patient_note_activity(spark, tables_dir, as_of=None):
    return reports.patient_note_activity(_extract(_tables(spark, tables_dir), as_of))


def notes_without_attending_signer(spark, tables_dir, as_of=None):
    t = _tables(spark, tables_dir)
    return reports.notes_without_attending_signer(activity.document_activity(t, clock_for(as_of)))


def attending_cosign_latency(spark, tables_dir, as_of=None):
    return reports.attending_cosign_latency(_tables(spark, tables_dir), clock_for(as_of))


def unsigned_resident_notes(spark, tables_dir, as_of=None):
    return reports.unsigned_resident_notes(_tables(spark, tables_dir), clock_for(as_of))


def observation_coverage_by_note_type(spark, tables_dir, as_of=None):
    return reports.observation_coverage_by_note_type(_tables(spark, tables_dir), clock_for(as_of))


def note_type_distribution(spark, tables_dir, as_of=None):
    return reports.note_type_distribution(_tables(spark, tables_dir), clock_for(as_of))


def open_or_recent_visits(spark, tables_dir, as_of=None):
    return notes.open_or_recent_visits(_tables(spark, tables_dir), clock_for(as_of))


def eligible_recent_notes(spark, tables_dir, as_of=None):
    return notes.eligible_recent_notes(_tables(spark, tables_dir), clock_for(as_of))


def visit_note_match(spark, tables_dir):
    return notes.visit_note_match(_tables(spark, tables_dir))


def note_type_resolution(spark, tables_dir):
    return notes.note_type_resolution(_tables(spark, tables_dir))


def resident_authored_notes(spark, tables_dir, as_of=None):
    return notes.resident_authored_notes(_tables(spark, tables_dir), clock_for(as_of))


def note_attestation_flags(spark, tables_dir, as_of=None):
    return observations.note_attestation_flags(_tables(spark, tables_dir), clock_for(as_of))


def note_service_values(spark, tables_dir, as_of=None):
    return observations.note_service_values(_tables(spark, tables_dir), clock_for(as_of))


def yesterday_last_status(spark, tables_dir, as_of=None):
    return history.yesterday_last_status(_tables(spark, tables_dir), clock_for(as_of))


def notes_changed_in_window(spark, tables_dir, as_of=None):
    return history.notes_changed_in_window(_tables(spark, tables_dir), clock_for(as_of))


def late_history_arrivals(spark, tables_dir, as_of=None):
    return history.late_history_arrivals(_tables(spark, tables_dir), clock_for(as_of))


def lost_last_second_changes(spark, tables_dir):
    return history.lost_last_second_changes(_tables(spark, tables_dir))


def duplicate_history_rows(spark, tables_dir):
    return history.duplicate_history_rows(_tables(spark, tables_dir))


def provider_daily_activity(spark, tables_dir):
    return history.provider_daily_activity(_tables(spark, tables_dir))


def note_status_transitions(spark, tables_dir):
    return history.note_status_transitions(_tables(spark, tables_dir))


def expired_account_changes(spark, tables_dir, as_of=None):
    return history.expired_account_changes(_tables(spark, tables_dir), clock_for(as_of))


def history_load_validation(spark, tables_dir):
    """Validate the change log, write the clean and quarantine tables in one
    pass, and return every row with its verdict as written."""
    t = _tables(spark, tables_dir)
    out = _work(spark, "history_load", tables_dir)
    history.write_validated_history(history.history_load_validation(t), out)
    return history.read_validated_history(spark, out)


def history_day_partitioning(spark, tables_dir):
    """Lay the change log out by change day and return the laid-out table."""
    t = _tables(spark, tables_dir)
    out = _work(spark, "history_by_day", tables_dir)
    history.write_history_by_day(t.document_history, out, whole=True)
    return history.read_history_by_day(spark, out)


def history_upsert(spark, tables_dir):
    """Bring the lasting table of current history up to date with the change
    log, and return it."""
    table = _work(spark, "history_current", tables_dir)
    history.follow_history(_tables(spark, tables_dir).document_history, table)
    return history.read_current_history(spark, table)


def approx_distinct_notes_per_user(spark, tables_dir):
    return sketches.approx_distinct_notes_per_user(_tables(spark, tables_dir))


def approx_signing_lag_quantiles(spark, tables_dir):
    return sketches.approx_signing_lag_quantiles(_tables(spark, tables_dir))


def approx_top_signers(spark, tables_dir):
    return sketches.approx_top_signers(_tables(spark, tables_dir))


def note_visit_key_mismatch(spark, tables_dir):
    return quality.note_visit_key_mismatch(_tables(spark, tables_dir))


def orphan_observations(spark, tables_dir):
    return quality.orphan_observations(_tables(spark, tables_dir))


def inactive_category_fallbacks(spark, tables_dir):
    return quality.inactive_category_fallbacks(_tables(spark, tables_dir))


def notes_missing_document_type(spark, tables_dir, as_of=None):
    return quality.notes_missing_document_type(_tables(spark, tables_dir), clock_for(as_of))


def unmatched_history_rows(spark, tables_dir, as_of=None):
    return quality.unmatched_history_rows(_tables(spark, tables_dir), clock_for(as_of))


def resident_cosign_sla(spark, tables_dir, as_of=None):
    return reports.resident_cosign_sla(_tables(spark, tables_dir), clock_for(as_of))


def ready_visits_trend(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    return reports.ready_visits_trend(rows)


def attending_signer_fallback_trend(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    return reports.attending_signer_fallback_trend(rows)


def extract_rerun_drift(spark, tables_dir):
    """The extract of one day as first run and as re-run a week later."""
    t = _tables(spark, tables_dir)
    stage = checkpoint_stage(spark)
    first = extract.extract_rows(t, RunClock(RunDays(RERUN_DAY, RERUN_DAY)), stage)
    again = extract.extract_rows(
        t, RunClock(RunDays(RERUN_DAY, RERUN_DAY, rerun_delay_days=RERUN_DELAY_DAYS)), stage
    )
    cols = [c for c in EXTRACT_COLUMNS if c not in ("FromDate", "ToDate")]
    return reports.extract_rerun_drift(first.select(*cols), again.select(*cols))


def extract_rerun_drift_reasons(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=RERUN_DAY):
    """Why notes' rows differ between each morning's run and a rerun later."""
    runs = RunDays(first_day, last_day)
    return drift.drift_reasons(drift.extract_versions(_tables(spark, tables_dir), runs, RERUN_DELAY_DAYS, checkpoint_stage(spark)))


def report_for_window(spark, tables_dir, as_of=None, window=REPORT_WINDOW):
    """Both result sets of one run, as published: 1 the activity, 2 the extract."""
    folders = publish_report(_tables(spark, tables_dir), _work(spark, "report_for_window", tables_dir), as_of, window)
    first, second = (spark.read.parquet(f).withColumn("result_set", F.lit(i)) for i, f in enumerate(folders, 1))
    only_first = [c for c in activity.ACTIVITY_COLUMNS if c not in EXTRACT_COLUMNS]
    return first.unionByName(second, allowMissingColumns=True).select("result_set", *EXTRACT_COLUMNS, *only_first)


def coding_database_load(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    """Load the published extracts into the coders' lasting note table and
    return each note as its newest extract shows it."""
    table = _work(spark, "coding_notes", tables_dir)
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    load_extract_days(rows, table, RunDays(first_day, last_day).days())
    return coding.newest_per_note(read_extract_days(spark, table))


def uncoded_visit_worklist(spark, tables_dir, as_of=DEFAULT_AS_OF, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    return coding.uncoded_visit_worklist(_tables(spark, tables_dir), rows, as_of)


def authors_blocking_coding(spark, tables_dir, as_of=DEFAULT_AS_OF, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    return coding.authors_blocking_coding(_tables(spark, tables_dir), rows, as_of)


def changes_after_coding(spark, tables_dir, as_of=None):
    return coding.changes_after_coding(_tables(spark, tables_dir), clock_for(as_of))


def reopened_notes(spark, tables_dir):
    return coding.reopened_notes(_tables(spark, tables_dir))


def patients_under_two_numbers(spark, tables_dir):
    return patients.patients_under_two_numbers(_tables(spark, tables_dir), checkpoint_stage(spark))


def editing_sessions(spark, tables_dir, gap=sessions.GAP):
    return sessions.editing_sessions(sessions.changes_in_sessions(_tables(spark, tables_dir), checkpoint_stage(spark), gap))


def concurrent_note_editing(spark, tables_dir, gap=sessions.GAP):
    return sessions.concurrent_note_editing(sessions.changes_in_sessions(_tables(spark, tables_dir), checkpoint_stage(spark), gap))


def time_until_final(spark, tables_dir, start=LOG_START, as_of=None):
    return coding.time_until_final(_tables(spark, tables_dir), clock_for(as_of), start)


def coding_wait_times(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    """How long visits wait for coding; also writes a summary per day."""
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    waits = coding.coding_wait_times(_tables(spark, tables_dir), rows, RunDays(first_day, last_day).run_time)
    waits = checkpoint_stage(spark)(waits)
    coding.coding_waits_by_day(waits).write.mode("overwrite").parquet(_work(spark, "coding_waits_by_day", tables_dir))
    return waits


def late_change_corrections(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    """Correct the extracts as published each morning for changes logged only
    later, and return the corrections."""
    t, runs = _tables(spark, tables_dir), RunDays(first_day, last_day)
    complete = _published_backfill(spark, tables_dir, runs.first_day, runs.last_day)
    clock = RunClock(runs)
    with temporary_stages(spark):
        stage = checkpoint_stage(spark)
        # A note without late changes was published as it is today, and one that is
        # not in the extract today was not in it then.
        note = ["run_day", "DocumentGUID"]
        late = stage(coding.late_notes(t, clock).join(complete.select(*note), note, "left_semi"))
        before = stage(extract.extract_backfill(coding.only_notes(coding.known_by_run(t, clock), late), clock, stage))
        now = stage(complete.join(late, note, "left_semi"))
        corrections = _work(spark, "corrections", tables_dir)
        found = coding.late_change_corrections(before, now).repartitionByRange("run_day", "DocumentGUID")
        found.write.mode("overwrite").partitionBy("run_day").parquet(corrections)
        schema = extract_schema().add("run_day", DateType()).add("correction", "string")
        written = spark.read.schema(schema).parquet(corrections).select(*schema.names)
        table = _work(spark, "corrected_extract", tables_dir)
        load_extract_days(complete.join(late, note, "left_anti").unionByName(before), table, runs.days())
        apply_corrections(written, table)
    return written


def coding_handoff(spark, tables_dir, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY):
    """Hand visits over to the coding system, in a series that starts with
    ``first_day``, and return its messages up to ``last_day``."""
    rows = _published_backfill(spark, tables_dir, first_day, last_day)
    table = os.path.join(_work(spark, "coding_handoff", tables_dir), first_day.isoformat())
    days = RunDays(first_day, last_day).days()
    hand_over(_tables(spark, tables_dir).client_document, rows, table, days)
    return read_handoff(spark, table, days)


def extract_without_identities(spark, tables_dir, secret=PASSING_SECRET, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY, run_time=RUN_TIME):
    """Write a copy of the extracts that names nobody, and return it.  Copies made
    with the same ``secret`` (text or bytes) can be joined."""
    rows = _published_backfill(spark, tables_dir, first_day, last_day, run_time)
    out = _work(spark, "research_copy", tables_dir)
    research.write_research_copy(rows, secret.encode() if isinstance(secret, str) else secret, out)
    return spark.read.parquet(out)
