"""Roster building blocks: divisions over time and the roster change log."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from noteledger.config import SETTINGS
from noteledger.functions.clock import clock_for
from noteledger.functions.expressions import ts_lit
from noteledger.plans import roster
from noteledger.sources.tables import Tables
from tests.conftest import data_dir, row_bag


@pytest.mark.parametrize("instant", [
    datetime(2025, 12, 1, 6, 0), datetime(2026, 1, 15, 6, 0), datetime(2026, 2, 10, 13, 30),
    datetime(2026, 3, 2, 6, 0), datetime(2027, 1, 1, 0, 0),
])
def test_division_timeline_agrees_with_divisions_at_an_instant(spark, instant):
    t = Tables(spark, data_dir("odd"))
    users = t.group_membership.select(F.col("UserGUID").alias("GUID")).distinct()
    at_instant = roster.holds_at(ts_lit(instant), F.col("valid_after"), F.col("valid_until"))
    via_timeline = users.join(roster.division_timeline(t), "GUID", "left").where(at_instant).select(
        "GUID", F.coalesce("Division", F.lit(SETTINGS.no_division)).alias("Division"))
    at = roster.divisions_at(t, ts_lit(instant)).select("GUID", "Division")
    direct = users.join(at, "GUID", "left").select(
        "GUID", F.coalesce("Division", F.lit(SETTINGS.no_division)).alias("Division"))
    assert row_bag(via_timeline.collect()) == row_bag(direct.collect())


def test_roster_change_log_marks_both_instants(spark):
    t = Tables(spark, data_dir("sf0.01"))
    a, b = clock_for(datetime(2026, 2, 1, 6, 0)), clock_for(datetime(2026, 3, 2, 6, 0))
    log = roster.roster_change_log(*(roster.provider_roster(t, x).distinct() for x in (a, b)))
    cols = roster.ROSTER_COLUMNS
    in_a = log.where("in_a").select(*cols).collect()
    in_b = log.where("in_b").select(*cols).collect()
    assert row_bag(in_a) == row_bag(roster.provider_roster(t, a).distinct().collect())
    assert row_bag(in_b) == row_bag(roster.provider_roster(t, b).distinct().collect())
    changes = {r.change for r in log.select("change").distinct().collect()}
    assert changes <= {"added", "removed", "kept"} and "kept" in changes
    assert log.where((F.col("change") == "kept") != (F.col("in_a") & F.col("in_b"))).count() == 0
