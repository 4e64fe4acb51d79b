"""Approximate statistics of the change log, with stated error bounds.

Each statistic is a mergeable aggregate: executors build partial states per
partition and only the small states are shuffled, so one very busy account
or day never gathers its raw rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.functions.expressions import seconds_between

# HyperLogLog++ relative standard deviation: 1% keeps the 5% error bound
# beyond five standard deviations for every account.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of a day's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_notes_per_user(t) -> DataFrame:
    """Per account: estimated distinct notes changed and exact row count."""
    return t.document_history.groupBy("UserGUID").agg(
        F.approx_count_distinct("ClientDocGUID", rsd=DISTINCT_RSD).cast("double").alias("notes_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_signing_lag_quantiles(t) -> DataFrame:
    """Per change day: estimated median, 90th and 99th percentile of the lag
    (seconds) between a change and its row being written."""
    h = t.document_history.where(F.col("CreatedWhen").isNotNull()).select(
        F.to_date("HistoryDtm").alias("day"),
        seconds_between("CreatedWhen", "HistoryDtm").alias("lag"),
    )
    q = h.groupBy("day").agg(
        F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    return q.select(
        "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n"
    )


def approx_top_signers(t, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the largest share of all change-log rows.

    Per-account counts are a combinable aggregate whose output has one row
    per account, so they are computed exactly (which satisfies any error
    bound at no extra cost); the total is a scalar subquery, and the top
    ``k`` is a distributed top-k (each partition keeps its best ``k``).
    """
    h = t.document_history
    total = h.select(F.count(F.lit(1))).scalar()
    counts = h.groupBy("UserGUID").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.select(
        "UserGUID", (F.col("n").cast("double") / total.cast("double")).alias("share_est"), "n"
    )
    return shares.orderBy(F.col("n").desc(), F.col("UserGUID").asc()).limit(k).select(
        "UserGUID", "share_est"
    )
