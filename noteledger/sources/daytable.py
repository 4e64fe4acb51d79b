"""A lasting table kept by day, whose loads take effect whole or not at all.

A load writes its rows to a folder of its own, ``rows/load=<id>/day=<day>``,
and then appends one small file to ``loads`` that says which days the load
replaces.  Readers follow those records, so a stop before the record leaves
the table as it was, and a load may read the table that it changes.  One
writer at a time.  Folders of replaced days stay until the table's owner
removes them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

LOADS = "seq bigint, load string, day date, filled boolean, inputs string"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def _loads(spark: SparkSession, location: str) -> list:
    """The newest load of each day (one row per day of the table)."""
    try:
        loads = spark.read.schema(LOADS).parquet(os.path.join(location, "loads"))
        return loads.groupBy("day").agg(F.max(F.struct("seq", "load", "filled", "inputs")).alias("last")).collect()
    except AnalysisException:
        return []  # nothing loaded yet


def replace_days(rows: DataFrame, location: str, days: Iterable[date | None], cluster: str | None, inputs: str | None = None) -> None:
    """Make ``rows`` the table's content for ``days``.

    ``rows`` has a ``day`` column with no other values than ``days``; a day
    without rows becomes empty.  Within a day, rows lie sorted into files by
    ``cluster``, so a large day is written by several tasks; without it, each
    task writes the rows that it has, which suits rows that lie by day already.
    ``inputs`` names what the rows were made from, for ``days_made_from``.
    """
    spark, load = rows.sparkSession, uuid4().hex
    place = os.path.join(location, "rows", f"load={load}")
    laid_out = rows if cluster is None else rows.repartitionByRange("day", cluster)
    laid_out.write.partitionBy("day").parquet(place)
    # The folders tell which days have rows, without another Spark job.
    filled = {os.path.basename(os.path.dirname(f)) for f in spark.read.schema(rows.schema).parquet(place).inputFiles()}
    seq = max((r["last"]["seq"] for r in _loads(spark, location)), default=0) + 1
    record = [(seq, load, d, f"day={d or NO_DAY}" in filled, inputs) for d in days]
    spark.createDataFrame(record, LOADS).coalesce(1).write.mode("append").parquet(os.path.join(location, "loads"))


def days_made_from(spark: SparkSession, location: str, inputs: str) -> set:
    """The days whose present rows were made from ``inputs``."""
    return {r["day"] for r in _loads(spark, location) if r["last"]["inputs"] == inputs}


def days_by_inputs(spark: SparkSession, location: str) -> dict[str | None, set]:
    """The table's days by what their present rows were made from."""
    found: dict[str | None, set] = {}
    for r in _loads(spark, location):
        found.setdefault(r["last"]["inputs"], set()).add(r["day"])
    return found


def confirm_days(spark: SparkSession, location: str, days: Iterable[date | None], inputs: str) -> None:
    """Record that ``inputs`` give the same rows that ``days`` hold already."""
    days, loads = set(days), _loads(spark, location)
    seq = max((r["last"]["seq"] for r in loads), default=0) + 1
    record = [(seq, r["last"]["load"], r["day"], r["last"]["filled"], inputs) for r in loads if r["day"] in days]
    if record:
        spark.createDataFrame(record, LOADS).coalesce(1).write.mode("append").parquet(os.path.join(location, "loads"))


def loaded_days(spark: SparkSession, location: str) -> set:
    """The days that were loaded, also those without rows."""
    return {r["day"] for r in _loads(spark, location)}


def read_days(spark: SparkSession, location: str, schema: StructType, days: Iterable[date | None] | None = None) -> DataFrame:
    """The table's rows (of ``days``, if given) with their ``day``.  ``schema``
    describes the columns without ``day``."""
    wanted = None if days is None else set(days)
    root = os.path.join(location, "rows")
    paths = [
        os.path.join(root, f"load={r['last']['load']}", f"day={r['day'] or NO_DAY}")
        for r in _loads(spark, location)
        if r["last"]["filled"] and (wanted is None or r["day"] in wanted)
    ]
    full = StructType([*schema.fields, StructField("day", DateType())])
    if not paths:
        return spark.createDataFrame([], full)
    stored = StructType([*full.fields, StructField("load", StringType())])
    return spark.read.schema(stored).option("basePath", root).parquet(*paths).select(*full.names)
