"""Hand-computed cases of the daily extract on a one-note world.

Base case (all values made up for the test): one open visit with one note,
authored on 2024-01-14 by resident R (division Med).  Attending A (division
Surg) changes it on 2024-01-15 at 10:00 with status 7.  The note's category
has sub-category Progress; the note has no observations.  The run instant is
2024-01-16 06:00, so the window is 2024-01-15 and the lookback cutoff
2023-01-16 06:00.
"""

from __future__ import annotations

import copy
from datetime import datetime

import pytest

from noteledger.functions.clock import clock_for
from noteledger.plans import activity, extract
from noteledger.sources.tables import SCHEMAS, Tables, schema_of

AS_OF = datetime(2024, 1, 16, 6, 0)
R, A, X = 9100000000000011, 9100000000000022, 9100000000000033
PATIENT, CHART, VISIT, NOTE = 9300000000000001, 9400000000000001, 9200000000000001, 9500000000000001
KIND, CATEGORY = 9600000000000001, 9700000000000001
ATTEST_ITEM, SERVICE_ITEM = 9900000000000001, 9900000000000002
UMBRELLA = "Affiliated Physicians Group"
SENTINEL = "No_Security_Group_Besides_Affiliated Physicians Group"


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def base_world() -> dict:
    return {
        "care_provider": [(R, "Resident, Rita", 1), (A, "Attending, Abe", 1)],
        "provider_ident": [(R, "R1", "Primary ID", 1), (A, "A1", "Primary ID", 1)],
        "user_account": [(R, "Resident", None, 1), (A, "Attending", None, 1)],
        "group_membership": [
            (R, 1, UMBRELLA, None), (R, 2, "Med", None),
            (A, 1, UMBRELLA, None), (A, 3, "Surg", None),
        ],
        "client_visit": [
            (VISIT, PATIENT, CHART, "V1", "0001", "Doe, Jane", 0, "ADM", None, None),
        ],
        "client_document": [
            (NOTE, PATIENT, CHART, VISIT, KIND, R, "Progress Note", ts("2024-01-14 09:00:00"),
             ts("2024-01-14 08:00:00"), 0, 0, 1),
        ],
        "care_document_type": [(KIND, CATEGORY)],
        "review_category": [(CATEGORY, "Progress", "Notes", 1)],
        "document_history": [
            (9800000000000001, PATIENT, NOTE, A, ts("2024-01-15 10:00:00"),
             ts("2024-01-15 10:00:05"), 0, 7),
        ],
        "observation_param": [],
        "obs_catalog_item": [(ATTEST_ITEM, "uk attending attest stmt"), (SERVICE_ITEM, "md doc document topic 2 rd")],
        "obs_list_value": [],
    }


def tables_of(spark, world: dict) -> Tables:
    frames = {n: spark.createDataFrame(world.get(n, []), schema_of(n)) for n in SCHEMAS}
    return Tables(spark, "/nonexistent", frames)


def run(spark, world: dict, as_of: datetime = AS_OF):
    t = tables_of(spark, world)
    clock = clock_for(as_of)
    return (
        activity.document_activity(t, clock).collect(),
        extract.daily_note_extract(t, clock).collect(),
    )


def edit(world: dict, table: str, index: int, **changes) -> dict:
    """A copy of ``world`` with fields of one row replaced (by column name)."""
    w = copy.deepcopy(world)
    names = schema_of(table).fieldNames()
    row = list(w[table][index])
    for k, v in changes.items():
        row[names.index(k)] = v
    w[table][index] = tuple(row)
    return w


def change(user=A, when="2024-01-15 10:00:00", written="2024-01-15 10:00:05", status=7, guid=9800000000000002, patient=PATIENT, arc=0):
    return (guid, patient, NOTE, user, ts(when), None if written is None else ts(written), arc, status)


def test_base_case(spark):
    rs1, rs2 = run(spark, base_world())
    assert len(rs1) == 1 and len(rs2) == 1
    row = rs2[0]
    assert row.Attending == "Attending, Abe" and row.Attending_ID == "A1"
    assert row.Division == "Surg"
    assert row.Resident_Involvement == "Yes"
    assert row.Is_It_Finalized == "Final"
    assert row.Note_Type == "Progress"
    assert row.Attestation_Present == "No" and row.Service is None
    assert row.FromDate == ts("2024-01-15 00:00:00") and row.ToDate == ts("2024-01-15 23:59:59")


def test_any_status_counts_not_only_signed(spark):
    rs1, rs2 = run(spark, edit(base_world(), "document_history", 0, DocumentStatusType=5))
    assert [r.Is_It_Finalized for r in rs2] == ["Incomplete"]


def test_earlier_change_is_in_activity_but_not_extract(spark):
    w = base_world()
    w["document_history"].append(change(when="2024-01-15 09:00:00", written="2024-01-15 09:00:05", status=9))
    rs1, rs2 = run(spark, w)
    assert len(rs1) == 2 and [r.Is_It_Finalized for r in rs2] == ["Final"]


@pytest.mark.parametrize("when,expected", [
    ("2024-01-15 00:00:00", 1), ("2024-01-15 23:59:59", 1), ("2024-01-15 23:59:59.500000", 0),
])
def test_window_is_closed_and_ends_at_last_whole_second(spark, when, expected):
    rs1, rs2 = run(spark, edit(base_world(), "document_history", 0, HistoryDtm=ts(when)))
    assert (len(rs1), len(rs2)) == (expected, expected)


def test_signing_time_may_fall_after_window(spark):
    rs1, rs2 = run(spark, edit(base_world(), "document_history", 0, CreatedWhen=ts("2024-01-16 01:00:00")))
    assert len(rs2) == 1 and rs2[0].Signed_Date > rs2[0].ToDate


def test_signer_off_roster_falls_back_to_author_without_division(spark):
    rs1, rs2 = run(spark, edit(base_world(), "document_history", 0, UserGUID=X))
    assert rs2[0].Attending == "Resident, Rita" and rs2[0].Division is None


def test_signer_without_division_uses_authors(spark):
    w = base_world()
    w["group_membership"] = [m for m in w["group_membership"] if m[2] != "Surg"]
    assert run(spark, w)[1][0].Division == "Med"
    w["group_membership"] = [m for m in w["group_membership"] if m[2] != "Med"]
    assert run(spark, w)[1][0].Division == SENTINEL


def test_ties_on_latest_time_are_all_kept(spark):
    w = base_world()
    w["document_history"].append(change(status=6))
    rs1, rs2 = run(spark, w)
    assert sorted(r.Is_It_Finalized for r in rs2) == ["Complete", "Final"]


def test_exact_repeat_collapses_in_extract(spark):
    w = base_world()
    w["document_history"].append(w["document_history"][0])
    rs1, rs2 = run(spark, w)
    assert (len(rs1), len(rs2)) == (2, 1)


def test_note_never_signed_is_only_in_activity(spark):
    rs1, rs2 = run(spark, edit(base_world(), "document_history", 0, CreatedWhen=None))
    assert (len(rs1), len(rs2)) == (1, 0)


def test_two_primary_identifiers_multiply_rows(spark):
    w = base_world()
    w["provider_ident"] += [(R, "R2", "Primary ID", 1), (A, "A2", "Primary ID", 1)]
    rs1, rs2 = run(spark, w)
    assert (len(rs1), len(rs2)) == (4, 4)
    assert {(r.Authoring_Provider_ID, r.Attending_ID) for r in rs2} == {
        ("R1", "A1"), ("R1", "A2"), ("R2", "A1"), ("R2", "A2")}


def test_note_joins_only_its_own_visit(spark):
    w = base_world()
    w["client_visit"].append((VISIT + 1, PATIENT, CHART, "V2", "0001", "Doe, Jane", 0, "ADM", None, None))
    rs1, rs2 = run(spark, w)
    assert [r.HQ_Visit_Number for r in rs1] == ["V1"]


def test_visit_archive_99_pairs_with_live_notes_only(spark):
    w = edit(base_world(), "client_visit", 0, ArcType=99)
    assert len(run(spark, w)[1]) == 1
    w = edit(w, "client_document", 0, ArcType=99)
    w = edit(w, "document_history", 0, ArcType=99)
    assert run(spark, w) == ([], [])


def test_only_exact_attending_occupation_signs(spark):
    rs1, rs2 = run(spark, edit(base_world(), "user_account", 1, OccupationCode="Physician"))
    assert rs2[0].Attending == "Resident, Rita" and rs2[0].Division is None


def test_later_change_by_non_attending_replaces_attending(spark):
    w = base_world()
    w["document_history"].append(change(user=R, when="2024-01-15 11:00:00", written="2024-01-15 11:00:05"))
    rs1, rs2 = run(spark, w)
    assert len(rs1) == 2 and len(rs2) == 1
    assert rs2[0].Attending == "Resident, Rita" and rs2[0].Division is None


def test_author_account_expired_early_yesterday_is_dropped(spark):
    w = edit(base_world(), "user_account", 0, ExpiryDtm=ts("2024-01-15 04:00:00"))
    assert run(spark, w) == ([], [])


@pytest.mark.parametrize("status,label", [(8, "Cancelled"), (42, "Check SCM"), (None, "Check SCM")])
def test_status_labels(spark, status, label):
    rs1, rs2 = run(spark, edit(base_world(), "document_history", 0, DocumentStatusType=status))
    assert [r.Is_It_Finalized for r in rs2] == [label]


def test_cancelled_note_is_dropped(spark):
    assert run(spark, edit(base_world(), "client_document", 0, IsCanceled=1)) == ([], [])


def test_authored_exactly_at_cutoff_is_dropped(spark):
    w = edit(base_world(), "client_document", 0, AuthoredDtm=ts("2023-01-16 06:00:00"))
    assert run(spark, w) == ([], [])


def _attestation(obs_guid, recorded="2024-01-15 12:00:00", canceled=0, patient=PATIENT, chart=CHART, item=ATTEST_ITEM, doc=9990000000000001):
    return (obs_guid, doc, patient, chart, NOTE, item, ts(recorded), canceled)


def test_attestation_after_run_instant_counts(spark):
    w = base_world()
    w["observation_param"] = [_attestation(9980000000000001, recorded="2024-01-17 00:00:00")]
    assert run(spark, w)[1][0].Attestation_Present == "Yes"


def test_two_attestations_give_one_row(spark):
    w = base_world()
    w["observation_param"] = [_attestation(9980000000000001), _attestation(9980000000000002)]
    rs2 = run(spark, w)[1]
    assert len(rs2) == 1 and rs2[0].Attestation_Present == "Yes"


@pytest.mark.parametrize("kwargs", [{"canceled": 1}, {"patient": PATIENT + 1}, {"chart": CHART + 1}])
def test_attestation_must_be_live_and_on_the_notes_chart(spark, kwargs):
    w = base_world()
    w["observation_param"] = [_attestation(9980000000000001, **kwargs)]
    assert run(spark, w)[1][0].Attestation_Present == "No"


@pytest.mark.parametrize("code", [None, "OUTREF1", "outref7"])
def test_unusable_identifier_drops_author(spark, code):
    assert run(spark, edit(base_world(), "provider_ident", 0, IDCode=code)) == ([], [])


def test_smallest_division_and_service_are_chosen(spark):
    w = base_world()
    w["group_membership"].append((A, 4, "Cardio", None))
    obs_doc = 9990000000000009
    w["observation_param"] = [_attestation(9980000000000001, item=SERVICE_ITEM, doc=obs_doc)]
    w["obs_list_value"] = [(PATIENT, obs_doc, "Renal", 1), (PATIENT, obs_doc, "Burns", 1),
                           (PATIENT, obs_doc, None, 1), (PATIENT + 1, obs_doc, "Aardvark", 1),
                           (PATIENT, obs_doc, "Acute", 0)]
    row = run(spark, w)[1][0]
    assert row.Division == "Cardio" and row.Service == "Burns" and row.Attestation_Present == "No"


def test_occupation_compares_folded(spark):
    w = edit(base_world(), "user_account", 0, OccupationCode="RESIDENT ")
    assert run(spark, w)[1][0].Resident_Involvement == "Yes"


def test_inactive_category_shows_note_name(spark):
    w = edit(base_world(), "review_category", 0, Active=0)
    assert run(spark, w)[1][0].Note_Type == "Progress Note"


def test_keys_above_2_53_are_kept_exactly(spark):
    rs2 = run(spark, base_world())[1]
    assert rs2[0].DocumentGUID == NOTE


@pytest.mark.parametrize("table,field,value", [
    ("client_document", "ClientGUID", PATIENT + 1),
    ("client_document", "ChartGUID", CHART + 1),
    ("document_history", "ClientGUID", PATIENT + 1),
    ("document_history", "ArcType", 1),
])
def test_key_disagreements_drop_the_note(spark, table, field, value):
    assert run(spark, edit(base_world(), table, 0, **{field: value})) == ([], [])
