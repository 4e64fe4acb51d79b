"""When accounts work on notes, and where two of them meet on one.

An account's changes form a session as long as none follows the one before by
more than a gap.  An interface account makes a large part of all changes, so
sessions are first found within single hours and then stitched together from
their first and last instants; no task gets all changes of an account.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noteledger.plans.history import reduce_to_current

GAP = timedelta(minutes=30)


def changes_in_sessions(t, stage: Callable[[DataFrame], DataFrame], gap: timedelta = GAP) -> DataFrame:
    """Every change of the current history with its ``session_start``."""
    break_ = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap.total_seconds()).cast("decimal(18,6)"))
    changes = reduce_to_current(t.document_history).select("UserGUID", "ClientDocGUID", "ClientGUID", "HistoryDtm", F.date_trunc("hour", "HistoryDtm").alias("hour"))
    in_hour = Window.partitionBy("UserGUID", "hour").orderBy("HistoryDtm")
    breaks = F.when(F.col("HistoryDtm") > F.lag("HistoryDtm").over(in_hour) + break_, 1).otherwise(0)
    changes = changes.withColumn("break", breaks).withColumn("piece", F.sum("break").over(in_hour))
    changes = stage(changes.drop("break"))
    pieces = changes.groupBy("UserGUID", "hour", "piece").agg(F.min("HistoryDtm").alias("first"), F.max("HistoryDtm").alias("last"))
    in_time = Window.partitionBy("UserGUID").orderBy("first")
    before = F.lag("last").over(in_time)
    starts = pieces.withColumn("start", F.when(before.isNull() | (F.col("first") > before + break_), F.col("first")))
    starts = starts.select("UserGUID", "hour", "piece", F.max("start").over(in_time).alias("session_start"))
    return changes.join(starts, ["UserGUID", "hour", "piece"]).drop("hour", "piece")


def editing_sessions(changes: DataFrame) -> DataFrame:
    """One row per session of ``changes_in_sessions``."""
    return changes.groupBy("UserGUID", "session_start").agg(
        F.max("HistoryDtm").alias("session_end"), F.count("*").alias("n_changes"),
        F.count_distinct("ClientDocGUID").alias("n_notes"), F.count_distinct("ClientGUID").alias("n_patients"),
    )


def concurrent_note_editing(changes: DataFrame) -> DataFrame:
    """Pairs of accounts that held one note at the same time.

    An account holds a note from its first to its last change of it within a
    session.  Holds meet in the days they touch, and a pair counts in the day in
    which its overlap starts, so holds of any length are compared once.
    """
    holds = changes.groupBy("ClientDocGUID", "UserGUID", "session_start").agg(F.min("HistoryDtm").alias("start"), F.max("HistoryDtm").alias("end"))
    days = F.explode(F.sequence(F.to_date("start"), F.to_date("end")))
    holds = holds.select("ClientDocGUID", "UserGUID", "start", "end", days.alias("day"))
    a, b = (holds.select("ClientDocGUID", "day", *[F.col(c).alias(f"{side}_{c}") for c in ("UserGUID", "start", "end")]) for side in "ab")
    start, end = F.greatest("a_start", "b_start"), F.least("a_end", "b_end")
    pairs = a.join(b, ["ClientDocGUID", "day"]).where((F.col("a_UserGUID") < F.col("b_UserGUID")) & (start <= end) & (F.to_date(start) == F.col("day")))
    return pairs.select(
        F.col("ClientDocGUID").alias("DocumentGUID"), F.col("a_UserGUID").alias("UserGUID_a"), F.col("b_UserGUID").alias("UserGUID_b"),
        start.alias("overlap_start"), end.alias("overlap_end"),
    )
