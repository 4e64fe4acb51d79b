"""Approximate statistics against exact answers, within their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from noteledger.plans import sketches
from noteledger.sources.tables import Tables
from tests.conftest import data_dir


def test_distinct_notes_per_user_within_bounds(spark):
    t = Tables(spark, data_dir("sf0.1"))
    est = sketches.approx_distinct_notes_per_user(t)
    exact = t.document_history.groupBy("UserGUID").agg(
        F.count_distinct("ClientDocGUID").alias("exact"), F.count(F.lit(1)).alias("rows"))
    j = est.join(exact, "UserGUID").collect()
    assert len(j) == exact.count()
    for r in j:
        assert r.n_rows == r.rows
        err = abs(r.notes_est - r.exact)
        assert err <= 0.05 * r.exact or (r.exact < 100 and err <= 2), r


def test_lag_quantiles_are_within_one_percent_rank(spark):
    t = Tables(spark, data_dir("sf0.01"))
    q = {r.day: r for r in sketches.approx_signing_lag_quantiles(t).collect()}
    lags = t.document_history.where(F.col("CreatedWhen").isNotNull()).select(
        F.to_date("HistoryDtm").alias("day"),
        (F.timestamp_diff("MICROSECOND", "HistoryDtm", "CreatedWhen") / 1e6).alias("lag"))
    by_day: dict = {}
    for r in lags.collect():
        by_day.setdefault(r.day, []).append(r.lag)
    assert set(by_day) == set(q)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert q[day].n == n
        for p, got in ((0.5, q[day].p50), (0.9, q[day].p90), (0.99, q[day].p99)):
            target = p * n
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (day, p)


def test_top_signers_share_bounds(spark):
    t = Tables(spark, data_dir("sf0.01"))
    top = sketches.approx_top_signers(t).collect()
    h = t.document_history
    total = h.count()
    exact = {r.UserGUID: r.n / total for r in h.groupBy("UserGUID").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(top) <= 20
    shown = {r.UserGUID: r.share_est for r in top}
    for user, share in exact.items():
        if share > 0.02:
            assert user in shown
    for user, est in shown.items():
        assert abs(est - exact[user]) <= 0.002
    ordered = [exact[r.UserGUID] for r in sorted(top, key=lambda r: -r.share_est)]
    big_seen_after_small = any(a < 0.005 and b > 0.02 for i, a in enumerate(ordered) for b in ordered[i + 1:])
    assert not big_seen_after_small
