"""Messages for the coding system, the research copy and co-sign alerts."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from noteledger import jobs
from noteledger.config import FINISHED_LABELS
from noteledger.functions.clock import clock_for
from noteledger.plans import notes, research, roster
from noteledger.plans.handoff import NOTE_FIELDS
from noteledger.sources.tables import Tables
from noteledger.streaming import alerts
from tests.conftest import assert_same_bag, data_dir

DAYS = [date(2026, 1, 2) + timedelta(days=i) for i in range(6)]


def fresh_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="noteledger-handoff-"), "out")


def expected_messages(rows, visit_of):
    """The messages, one visit and day at a time."""
    out, current, standing, version = [], {}, {}, {}
    for day in DAYS:
        today = [r for r in rows if r[-1] == day]
        for note in {r[0] for r in today}:
            current[note] = {r[:-1] for r in today if r[0] == note}
        for visit in {visit_of[r[0]] for r in today}:
            mine = {n: s for n, s in current.items() if visit_of[n] == visit}
            package = sorted({r for s in mine.values() for r in s}, key=lambda r: [(x is not None, x or "") if i else x for i, x in enumerate(r)])
            ready = all(any(r[5] in FINISHED_LABELS for r in s) for s in mine.values())
            before = standing.get(visit)
            action = ("send" if before is None else "replace" if package != before else None) if ready else "withdraw" if before is not None else None
            standing[visit] = package if ready else None
            if action:
                version[visit] = version.get(visit, 0) + 1
                out.append((visit, day, action, version[visit], f"V{visit}", f"M{visit}", tuple(package) if ready else None))
    return out


@pytest.mark.parametrize("runs", [[DAYS], [DAYS[:1], DAYS[:3], DAYS[:3], DAYS]])
def test_messages_equal_a_day_by_day_account(spark, runs):
    rng, visit_of = random.Random(5), {n: n % 7 for n in range(20)}
    rows = {
        (n, rng.choice(["a", "Ä", None]), None, None, None, rng.choice(["Final", "Final", "Complete,Appended", "Incomplete", None]), "No", None, day)
        for day in DAYS for n in visit_of for _ in range(2) if rng.random() < 0.3
    }
    schema = "DocumentGUID bigint, Note_Type string, Date_Of_Service timestamp_ntz, Authoring_Provider_ID string, Attending_ID string, Is_It_Finalized string, Attestation_Present string, Service string, run_day date"
    documents = spark.createDataFrame(list(visit_of.items()), "GUID bigint, ClientVisitGUID bigint")
    frame = spark.createDataFrame(list(rows), schema).join(documents, F.col("GUID") == F.col("DocumentGUID"))
    frame = frame.select(*NOTE_FIELDS, "run_day", F.concat(F.lit("V"), "ClientVisitGUID").alias("HQ_Visit_Number"), F.concat(F.lit("M"), "ClientVisitGUID").alias("MRN"))
    table = fresh_dir()
    for days in runs:
        jobs.hand_over(documents, frame, table, days)
    got = [
        (r.VisitGUID, r.run_day, r.action, r.version, r.HQ_Visit_Number, r.MRN, None if r.notes is None else tuple(tuple(n) for n in r.notes))
        for r in jobs.read_handoff(spark, table).collect()
    ]
    expected = expected_messages(rows, visit_of)
    assert {m[2] for m in expected} == {"send", "replace", "withdraw"}
    assert_same_bag(got, expected)
    with pytest.raises(ValueError):
        jobs.hand_over(documents, frame, table, [DAYS[0] - timedelta(days=1)])


def test_research_copy_keeps_intervals_and_hides_names(spark):
    t = Tables(spark, data_dir("sf0.01"))
    runs = jobs.RunDays(date(2026, 2, 9), date(2026, 2, 11))
    out = fresh_dir()
    jobs.run_extract_backfill(t, out, runs)
    rows = jobs.read_backfill(spark, out, runs)
    key = b"made-up key"
    copy = research.without_identities(rows, key)
    plan = copy._jdf.queryExecution().toString()
    assert "made-up" not in plan and key.hex() not in plan.lower()
    # Row by row: the projection keeps the order of its input.
    before, after = rows.collect(), copy.collect()
    assert len(before) == len(after) > 0
    names, shifts = {}, {}
    for a, b in zip(before, after):
        pairs = [("p", a.MRN, b.patient_id), ("v", a.HQ_Visit_Number, b.visit_id), ("n", a.DocumentGUID, b.note_id),
                 ("c", a.Authoring_Provider_ID, b.author_id), ("c", a.Attending_ID, b.attending_id)]
        for kind, old, new in pairs:
            assert (old is None) == (new is None) and names.setdefault((kind, old), new) == new
        back = a.run_day - b.run_day
        assert timedelta(days=1) <= back <= timedelta(days=365) and shifts.setdefault(a.MRN, back) == back
        for c in ("Author_Date", "Signed_Date", "Date_Of_Service"):
            assert b[c] == (a[c] and a[c] - back)
    used = [v for v in names.values() if v]
    assert len(set(used)) == len(used) and len(set(shifts.values())) > 10
    other = {r.patient_id for r in research.without_identities(rows, b"another made-up key").collect()}
    assert not other & set(used)
    research.write_research_copy(rows, key, fresh := fresh_dir())
    assert_same_bag(spark.read.parquet(fresh).collect(), after)


def expected_alerts(t, as_of, start):
    clock = clock_for(as_of)
    people = roster.provider_roster(t, clock).collect()
    occupation = {r.GUID: (r.OccupationCode or "").rstrip(" ").lower() for r in people}
    division = {r.GUID: r.Division for r in people}
    known = {}
    for r in t.document_history.collect():
        if occupation.get(r.UserGUID) == "attending":
            known.setdefault((r.ClientDocGUID, r.ClientGUID, r.ArcType), []).append(r.CreatedWhen or r.HistoryDtm)
    out = []
    for n in notes.eligible_recent_notes(t, clock).collect():
        due = n.AuthoredDtm + timedelta(hours=24)
        if n.AuthoredDtm >= start and occupation.get(n.AuthoredProviderGUID) == "resident" and due <= as_of:
            if not any(k <= due for k in known.get((n.GUID, n.ClientGUID, n.ArcType), [])):
                out.append((n.GUID, n.AuthoredProviderGUID, division[n.AuthoredProviderGUID], n.AuthoredDtm, due))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_however_the_streams_are_split(spark, folder):
    as_of, start = datetime(2026, 3, 2, 6), datetime(2026, 1, 1)
    t, base = Tables(spark, data_dir(folder)), fresh_dir()
    landed, logged, table, checkpoint, raised = (os.path.join(base, p) for p in ("notes", "log", "table", "checkpoint", "alerts"))
    written = F.col("HistoryDtm") >= "2026-02-01"
    for changes, documents in [(t.document_history.where(written), t.client_document), (t.document_history.where(~written), t.client_document.limit(50))]:
        documents.repartition(2).write.mode("append").parquet(landed)
        changes.repartition(2).write.mode("append").parquet(logged)
        alerts.start_cosign_watch(t, clock_for(as_of), landed, logged, table, checkpoint, start, 1).awaitTermination()
    expected = expected_alerts(t, as_of, start)
    early = datetime(2026, 2, 10, 6)
    for instant in (early, as_of, as_of):  # a later run adds only what is new
        alerts.raise_alerts(spark, table, raised, instant)
        assert_same_bag(alerts.read_alerts(spark, raised).collect(), [a for a in expected if a[4] <= instant])
    assert len(expected) > 10
