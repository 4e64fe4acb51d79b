"""Streaming jobs that keep change-log summaries current as rows arrive.

Both read a folder of change-log files as a file stream.  Rows may arrive in
any order and be repeated; late rows of any lateness still count, so no
watermark bounds the state: exact distinct counts keep their keys in the
state store (partitioned by key across executors and checkpointed to shared
storage, so a restart neither loses nor double counts rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings
from noteledger.functions.expressions import decode_status
from noteledger.sources.tables import SCHEMAS
from noteledger.streaming.changelog import batch_writer, current_rows


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on executor disk, checkpointed to
    shared storage) unless the session chose a provider: the de-duplication
    state of these jobs grows with the change log and must not live in the
    JVM heap."""
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)


def table_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a file stream over ``source``: a folder of Parquet files,
    possibly in partition folders, or one file."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path must be a folder; a pattern may also match a file.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def history_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a file stream."""
    return table_stream(spark, "document_history", source_dir, max_files_per_trigger)


# --- current status per note ----------------------------------------------

STATUS_SCHEMA = "ClientDocGUID bigint, last_change timestamp_ntz, status int, n_changes bigint"


def note_status_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per note the current change (greatest by
    HistoryDtm, CreatedWhen, GUID, status, nulls lowest) and the number of
    distinct change GUIDs.

    Two branches of one query: every row competes for the current change (a
    ``max`` over a struct, unaffected by repeats), while a de-duplicated
    (note, GUID) branch counts changes.
    """
    order = F.struct("HistoryDtm", "CreatedWhen", "GUID", "DocumentStatusType")
    best = rows.select("ClientDocGUID", order.alias("best"), F.lit(None).cast("bigint").alias("g"))
    guids = rows.select(
        "ClientDocGUID", F.lit(None).cast(best.schema["best"].dataType).alias("best"),
        F.col("GUID").alias("g"),
    ).dropDuplicates(["ClientDocGUID", "g"])
    agg = best.unionByName(guids).groupBy("ClientDocGUID").agg(
        F.max("best").alias("best"), F.count("g").alias("n_changes")
    )
    return agg.select(
        "ClientDocGUID",
        F.col("best.HistoryDtm").alias("last_change"),
        F.col("best.DocumentStatusType").alias("status"),
        "n_changes",
    )


COMPACT_EVERY = 20


def start_status_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the current-status job; returns the ``StreamingQuery``."""
    use_disk_backed_state(spark)
    updates = note_status_updates(history_stream(spark, source_dir, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, ["ClientDocGUID"], STATUS_SCHEMA, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_note_status(spark: SparkSession, table_dir: str, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """The current-status table: one row per note with its status label."""
    cur = current_rows(spark, table_dir, ["ClientDocGUID"], STATUS_SCHEMA)
    return cur.select(
        "ClientDocGUID", "last_change", "status",
        decode_status("status", settings).alias("Is_It_Finalized"), "n_changes",
    )


# --- daily activity counts -------------------------------------------------

DAILY_SCHEMA = "day date, kind string, n bigint"
DAILY_KINDS = ["n_rows", "n_changes", "n_notes", "n_late"]


def daily_activity_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregate of (day, kind) counts.  Rows are counted as they
    come; changes, notes and late changes through a de-duplicated branch of
    (day, kind, key) facts.  A change is late when its row was written on or
    after the next midnight."""
    day = F.to_date("HistoryDtm")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    all_rows = rows.select(day.alias("day"), F.lit("n_rows").alias("kind"), F.lit(None).cast("bigint").alias("key"))
    changes = rows.select(day.alias("day"), F.lit("n_changes").alias("kind"), F.col("GUID").alias("key"))
    notes = rows.select(day.alias("day"), F.lit("n_notes").alias("kind"), F.col("ClientDocGUID").alias("key"))
    late = rows.where(F.col("CreatedWhen") >= next_midnight).select(
        day.alias("day"), F.lit("n_late").alias("kind"), F.col("GUID").alias("key")
    )
    distinct_facts = changes.unionByName(notes).unionByName(late).dropDuplicates(["day", "kind", "key"])
    return all_rows.unionByName(distinct_facts).groupBy("day", "kind").agg(F.count(F.lit(1)).alias("n"))


def start_daily_activity_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    use_disk_backed_state(spark)
    updates = daily_activity_updates(history_stream(spark, source_dir, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, ["day", "kind"], DAILY_SCHEMA, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per day with its current counts (0 where a kind never
    occurred)."""
    cur = current_rows(spark, table_dir, ["day", "kind"], DAILY_SCHEMA)
    wide = cur.groupBy("day").pivot("kind", DAILY_KINDS).agg(F.max("n"))
    return wide.select("day", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in DAILY_KINDS])
