"""Run the streaming jobs over whole source tables and return their results.

The tables are streamed from where they lie.  Each call uses fresh folders for
its state and results, so it takes in every file.
"""

from __future__ import annotations

import os
import uuid

from noteledger.config import DEFAULT_AS_OF
from noteledger.functions.clock import clock_for
from noteledger.jobs import LOG_START, _tables, _work
from noteledger.sources.tables import table_path
from noteledger.streaming import alerts, status

FILES_PER_TRIGGER = 40


def _fresh(spark, tables_dir, job):
    """New folders for a run's table and checkpoint."""
    base = os.path.join(_work(spark, job, tables_dir), f"run-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def history_status_stream(spark, tables_dir):
    table, checkpoint = _fresh(spark, tables_dir, "history_status_stream")
    log = table_path(tables_dir, "document_history")
    status.start_status_stream(spark, log, table, checkpoint, FILES_PER_TRIGGER).awaitTermination()
    return status.current_note_status(spark, table)


def daily_activity_stream(spark, tables_dir):
    table, checkpoint = _fresh(spark, tables_dir, "daily_activity_stream")
    log = table_path(tables_dir, "document_history")
    status.start_daily_activity_stream(spark, log, table, checkpoint, FILES_PER_TRIGGER).awaitTermination()
    return status.daily_activity(spark, table)


def overdue_cosign_alerts(spark, tables_dir, start=LOG_START, as_of=DEFAULT_AS_OF):
    """Residents' notes that no attending had changed 24 hours after their writing."""
    table, checkpoint = _fresh(spark, tables_dir, "overdue_cosign_alerts")
    notes, log = table_path(tables_dir, "client_document"), table_path(tables_dir, "document_history")
    t = _tables(spark, tables_dir)
    alerts.start_cosign_watch(t, clock_for(as_of), notes, log, table, checkpoint, start, FILES_PER_TRIGGER).awaitTermination()
    raised = table + "-alerts"
    alerts.raise_alerts(spark, table, raised, as_of)
    return alerts.read_alerts(spark, raised)
