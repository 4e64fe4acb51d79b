"""Sessions that cross hours, and holds that last for days, on made-up changes."""

from __future__ import annotations

from datetime import datetime, timedelta

from noteledger.plans import sessions
from noteledger.sources.sinks import checkpoint_stage
from noteledger.sources.tables import Tables, schema_of


def test_sessions_and_holds(spark):
    start = datetime(2026, 1, 1, 23, 50)
    # Account 1 changes note 5 every 30 minutes for three days, account 2 once within, account 3 a moment after.
    rows = [(k, 1, start + timedelta(minutes=30 * k)) for k in range(144)]
    end = rows[-1][2]
    rows += [(200, 2, end - timedelta(hours=20)), (201, 2, end - timedelta(hours=19, minutes=30)), (202, 3, end + timedelta(microseconds=1))]
    rows += [(203, 2, end - timedelta(hours=19) + timedelta(microseconds=1)), (204, 3, end + timedelta(hours=9))]
    log = spark.createDataFrame([(g, 7, 5, u, at, at, 0, 7) for g, u, at in rows] * 2, schema_of("document_history"))
    changes = sessions.changes_in_sessions(Tables(spark, "").with_table("document_history", log), checkpoint_stage(spark))
    found = {(r.UserGUID, r.session_start, r.session_end, r.n_changes, r.n_notes, r.n_patients) for r in sessions.editing_sessions(changes).collect()}
    at = {g: x for g, _, x in rows}
    assert found == {
        (1, start, end, 144, 1, 1), (2, at[200], at[201], 2, 1, 1), (2, at[203], at[203], 1, 1, 1), (3, at[202], at[202], 1, 1, 1), (3, at[204], at[204], 1, 1, 1),
    }
    pairs = [tuple(r) for r in sessions.concurrent_note_editing(changes).collect()]
    assert sorted(pairs) == [(5, 1, 2, at[200], at[201]), (5, 1, 2, at[203], at[203])]
