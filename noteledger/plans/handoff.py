"""Messages that hand visits over to the coding system.

A visit's package is what the extracts so far say about all its notes.  It is
handed over once every note is finished, replaced when it changes and withdrawn
when a note becomes unfinished again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteledger.config import FINISHED_LABELS
from noteledger.functions.expressions import date_lit

NOTE_FIELDS = [
    "DocumentGUID", "Note_Type", "Date_Of_Service", "Authoring_Provider_ID", "Attending_ID",
    "Is_It_Finalized", "Attestation_Present", "Service",
]
MESSAGE_COLUMNS = ["VisitGUID", "run_day", "action", "version", "HQ_Visit_Number", "MRN", "notes"]

PACKAGES = (
    "VisitGUID bigint, action string, version int, HQ_Visit_Number string, MRN string, "
    "notes array<struct<DocumentGUID: bigint, Note_Type: string, Date_Of_Service: timestamp_ntz, Authoring_Provider_ID: string, "
    "Attending_ID: string, Is_It_Finalized: string, Attestation_Present: string, Service: string>>"
)


def _finished(notes: str) -> Column:
    """Whether one of a note's rows shows it finished."""
    return F.exists(notes, lambda n: F.coalesce(n["Is_It_Finalized"].isin(list(FINISHED_LABELS)), F.lit(False)))


def visit_packages(documents: DataFrame, rows: DataFrame, earlier: DataFrame, first_day: date) -> DataFrame:
    """The package of each visit on each day that extracts one of its notes.

    ``rows`` are the extracts from ``first_day`` on, ``earlier`` this function's
    result for the days before.  ``action`` is null where the coding system
    needs no message; ``version`` counts the visit's messages so far.
    """
    visits = documents.select(F.col("GUID").alias("DocumentGUID"), F.col("ClientVisitGUID").alias("VisitGUID"))
    new = rows.join(visits, "DocumentGUID").groupBy("VisitGUID", "DocumentGUID", "run_day").agg(
        F.collect_set(F.struct(*NOTE_FIELDS)).alias("notes"), F.max("HQ_Visit_Number").alias("HQ_Visit_Number"), F.max("MRN").alias("MRN")
    )
    # Of the days before, the last package of a visit tells all its notes' rows.
    last = earlier.join(new.select("VisitGUID"), "VisitGUID", "left_semi").groupBy("VisitGUID").agg(
        F.max_by(F.struct("run_day", "version", "notes"), "run_day").alias("last")
    )
    old = last.select("VisitGUID", "last.run_day", F.col("last.version").alias("sent"), F.explode("last.notes").alias("note"))
    old = old.groupBy("VisitGUID", F.col("note.DocumentGUID").alias("DocumentGUID"), "run_day").agg(
        F.collect_list("note").alias("notes"), F.max("sent").alias("sent")
    )
    # A note's rows hold until the next day that extracts it.
    until = F.lead("run_day").over(Window.partitionBy("VisitGUID", "DocumentGUID").orderBy("run_day"))
    days = F.collect_set("run_day").over(Window.partitionBy("VisitGUID"))
    held = new.unionByName(old, allowMissingColumns=True).withColumns({"until": until, "days": days})
    in_force = F.filter("days", lambda d: (d >= F.col("run_day")) & (F.col("until").isNull() | (d < F.col("until"))))
    packages = held.withColumn("day", F.explode(in_force)).groupBy("VisitGUID", F.col("day").alias("run_day")).agg(
        F.sort_array(F.flatten(F.collect_list("notes"))).alias("notes"), F.min(_finished("notes")).alias("ready"),
        F.max("HQ_Visit_Number").alias("HQ_Visit_Number"), F.max("MRN").alias("MRN"), F.max("sent").alias("sent"),
    )
    # A package stands exactly if it was ready on the visit's day before.
    order = Window.partitionBy("VisitGUID").orderBy("run_day")
    packages = packages.withColumn("standing", F.lag(F.when(F.col("ready"), F.col("notes"))).over(order))
    stands = F.col("standing").isNotNull()
    action = (
        F.when(F.col("run_day") < date_lit(first_day), None)
        .when(F.col("ready") & ~stands, "send")
        .when(F.col("ready") & ~F.col("notes").eqNullSafe(F.col("standing")), "replace")
        .when(~F.col("ready") & stands, "withdraw")
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    sent = F.coalesce(F.max("sent").over(so_far), F.lit(0))
    numbered = packages.withColumn("action", action).withColumn("version", (sent + F.count("action").over(so_far)).cast("int"))
    return numbered.where(F.col("run_day") >= date_lit(first_day)).select(*MESSAGE_COLUMNS)


def messages(packages: DataFrame) -> DataFrame:
    """What the coding system is told: a withdrawal carries no notes."""
    notes = F.when(F.col("action") != "withdraw", F.col("notes"))
    return packages.where(F.col("action").isNotNull()).withColumn("notes", notes).select(*MESSAGE_COLUMNS)
