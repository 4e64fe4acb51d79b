"""Generic operators on small made-up rows, including nulls and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from noteledger.functions.expressions import decode_status, fold_text, replace_sentinel, yes_no
from noteledger.operators.filters import filter_in, filter_prefix, filter_unexpired
from noteledger.operators.joins import flag_exists, lookup_first
from noteledger.operators.reduce import latest_per_key


def test_in_and_not_in_reject_nulls(spark):
    df = spark.createDataFrame([("a",), ("B ",), (None,), ("c",)], "x string")
    assert sorted(r.x for r in filter_in(df, "x", ["A", "b"], folded=True).collect()) == ["B ", "a"]
    assert [r.x for r in filter_in(df, "x", ["A", "b"], negate=True, folded=True).collect()] == ["c"]


def test_prefix_tests_fold_case_and_reject_nulls(spark):
    df = spark.createDataFrame([("OUTREF1",), ("outref",), (" outref",), (None,), ("P1",)], "x string")
    assert sorted(r.x for r in filter_prefix(df, "x", "OUTREF").collect()) == ["OUTREF1", "outref"]
    assert sorted(r.x for r in filter_prefix(df, "x", "OUTREF", negate=True).collect()) == [" outref", "P1"]


def test_unexpired_keeps_null_and_later(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL), (timestamp_ntz'2026-03-01 06:00:00'), "
        "(timestamp_ntz'2026-03-01 06:00:01') AS v(e)")
    cut = F.lit("2026-03-01 06:00:00").cast("timestamp_ntz")
    assert filter_unexpired(df, "e", cut).count() == 2
    assert filter_unexpired(df, "e", cut, inclusive=True).count() == 3


def test_latest_per_key_keeps_ties_and_drops_null_times(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (3, None, "e"), (3, 1, "f")],
        "k int, t int, v string")
    got = sorted((r.k, r.v) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [(1, "a"), (1, "b"), (3, "f")]


def test_lookups_never_change_row_count(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1, "z"), (1, "y"), (1, None), (3, "x")], "k2 int, v string")
    first = lookup_first(left, right, [("k", "k2")], "v", "first", default="none").collect()
    assert sorted((r.k is None, r.k, r.first) for r in first) == [
        (False, 1, "y"), (False, 1, "y"), (False, 2, "none"), (True, None, "none")]
    flags = flag_exists(left, right, [("k", "k2")], "has").collect()
    assert sorted((r.k is None, r.has) for r in flags) == [(False, False), (False, True), (False, True), (True, False)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(7, "S", "X"), (None, None, "Y"), (42, "D", "Z")], "s int, d string, f string")
    rows = df.select(
        decode_status("s").alias("label"),
        replace_sentinel("d", "S", "f").alias("div"),
        yes_no(F.col("d") == "D").alias("yn"),
        fold_text(F.lit("  Mixed Case  ")).alias("folded"),
    ).collect()
    assert [r.label for r in rows] == ["Final", "Check SCM", "Check SCM"]
    assert [r.div for r in rows] == ["X", None, "D"]
    assert [r.yn for r in rows] == ["No", "No", "Yes"]
    assert rows[0].folded == "  mixed case"
