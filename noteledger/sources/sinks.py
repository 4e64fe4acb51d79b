"""Idempotent writers and the shared work folder.

Writers replace whole partitions, so running a job twice for the same day
gives the same files as running it once, and a job that stops half way can
simply be run again.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def workspace_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private temporary folder (recorded in the
    session so every later call agrees); on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        base = tempfile.mkdtemp(prefix="noteledger-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "_rdd_checkpoints"))
    return os.path.join(base, name)


def overwrite_day(df: DataFrame, location: str, column: str, day) -> str:
    """Replace the partition ``<location>/<column>=<day>`` with ``df``'s rows.

    A static overwrite of that one folder: other days are untouched and the
    day is replaced even when ``df`` has no rows.  ``df`` must not carry the
    partition column.
    """
    path = os.path.join(location, f"{column}={day}")
    df.write.mode("overwrite").parquet(path)
    return path


def overwrite_partitions(df: DataFrame, location: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions
    present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(location)
    )


_temporary: ContextVar[list[str] | None] = ContextVar("_temporary", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove intermediates once the work that needs them is done.

    At the end of the block, also after a failure, the tables go that functions
    got from ``checkpoint_stage`` inside the block have written.  So the block
    must write its results elsewhere, and return nothing that still reads them.
    """
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        context = spark.sparkContext
        for table in made:
            path = context._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_stage(spark: SparkSession):
    """A function that materialises a DataFrame as Parquet in the shared work
    folder and reads it back (cutting its lineage), for intermediates that a
    plan reads more than once.

    A written table, unlike an RDD checkpoint, gives the optimizer its real
    size: the later joins can broadcast a small stage, and runtime filters are
    built from the small side rather than by re-scanning the large one.  Each
    call writes a new folder, so a retried job never reads a half-written one.
    The tables stay, unless the function was made inside ``temporary_stages``.
    """
    base, made = workspace_dir(spark, "_staged"), _temporary.get()

    def stage(df: DataFrame) -> DataFrame:
        path = os.path.join(base, uuid.uuid4().hex)
        if made is not None:
            made.append(path)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return stage
