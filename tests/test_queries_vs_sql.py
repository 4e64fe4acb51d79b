"""Every report whose result plain SQL can state, against that SQL, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from noteledger import jobs
from noteledger.plans import sql
from tests.conftest import assert_same_bag, data_dir

CHECKED = """provider_roster user_divisions roster_attendings roster_identifier_conflicts open_or_recent_visits
eligible_recent_notes visit_note_match notes_changed_in_window note_type_resolution
resident_authored_notes note_attestation_flags note_service_values yesterday_last_status
late_history_arrivals lost_last_second_changes duplicate_history_rows provider_daily_activity
note_status_transitions expired_account_changes history_load_validation history_upsert
history_day_partitioning note_visit_key_mismatch orphan_observations inactive_category_fallbacks
notes_missing_document_type attending_cosign_latency unsigned_resident_notes
observation_coverage_by_note_type note_type_distribution unmatched_history_rows roster_change_log
resident_cosign_sla reopened_notes time_until_final
editing_sessions concurrent_note_editing""".split()
#: Reports over rows that other jobs publish.
ON_PUBLISHED = """visits_ready_for_coding daily_status_counts resident_notes_without_attestation notes_without_service
service_division_matrix patient_note_activity notes_without_attending_signer division_daily_volume
attending_daily_workload extract_day_over_day_changes ready_visits_trend
attending_signer_fallback_trend coding_database_load uncoded_visit_worklist authors_blocking_coding
coding_wait_times""".split()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sql_engines, name, folder):
    tables = data_dir(folder)
    result = getattr(jobs, name)(spark, tables).collect()
    expected = sql_engines(tables).execute(getattr(sql, name.upper() + "_SQL")).fetchall()
    assert_same_bag(result, expected)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def published(request, spark, sql_engines):
    """The published rows as tables of the SQL engine."""
    tables = data_dir(request.param)
    con = sql_engines(tables).cursor()
    for name in ("daily_note_extract", "document_activity", "extract_backfill_range"):
        con.register(name, getattr(jobs, name)(spark, tables).toArrow())
    return tables, con


@pytest.mark.parametrize("name", ON_PUBLISHED)
def test_report_matches_sql_on_published_rows(spark, published, name):
    tables, con = published
    expected = con.execute(getattr(sql, name.upper() + "_SQL")).fetchall()
    assert_same_bag(getattr(jobs, name)(spark, tables).collect(), expected)


def test_daily_extract_is_delivered_in_order(spark):
    rows = jobs.daily_note_extract(spark, data_dir("sf0.01")).collect()

    def fold(x):
        return None if x is None else x.rstrip(" ").lower()

    def key(r):
        # Ascending with nulls first.
        return tuple(
            (v is not None, v) for v in (fold(r.Patient_Name), fold(r.Note_Type), r.Date_Of_Service, r.DocumentGUID)
        )

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) > 0
