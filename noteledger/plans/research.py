"""A copy of the daily extracts for research, without identities.

Identifiers become keyed digests (HMAC), and all dates of a patient move back by
the same number of days, so the time between a patient's events stays.

The digests come from a Python function in Arrow batches, not from built-in
functions: those would need the secret as a literal, and Spark writes literals
into plans, logs and its event history.
"""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT_COLUMNS = [
    "Document_Name_GUID", "Resident_Involvement", "Is_It_Finalized", "Attestation_Present", "Service", "Division",
]


def _digest(secret: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(secret, f"{kind}:{value}".encode(), "sha256")


def stand_in(column: str, secret: bytes, kind: str) -> Column:
    """A name for each value of ``column``, the same for equal values of one
    ``kind``.  Null stays null."""

    @F.arrow_udf("string")
    def stand_in(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else _digest(secret, kind, v).hex() for v in values.to_pylist()], pa.string())

    return stand_in(F.col(column).cast("string"))


def days_back(column: str, secret: bytes) -> Column:
    """1 to 365 days for each value; null counts as an empty text."""

    @F.arrow_udf("int")
    def days_back(values: pa.Array) -> pa.Array:
        return pa.array([1 + int.from_bytes(_digest(secret, "days", v)) % 365 for v in values.to_pylist()], pa.int32())

    return days_back(F.coalesce(column, F.lit("")))


def without_identities(rows: DataFrame, secret: bytes) -> DataFrame:
    """One row for each extract row (with ``run_day``), naming no patient, visit
    or provider."""
    named = rows.select(
        stand_in("MRN", secret, "patient").alias("patient_id"), stand_in("HQ_Visit_Number", secret, "visit").alias("visit_id"),
        stand_in("DocumentGUID", secret, "note").alias("note_id"), stand_in("Authoring_Provider_ID", secret, "provider").alias("author_id"),
        stand_in("Attending_ID", secret, "provider").alias("attending_id"), days_back("MRN", secret).alias("back"),
        "run_day", "Author_Date", "Signed_Date", "Date_Of_Service", *KEPT_COLUMNS,
    )
    earlier = [(F.col(c) - F.make_dt_interval("back")).alias(c) for c in ("Author_Date", "Signed_Date", "Date_Of_Service")]
    return named.select(
        "patient_id", "visit_id", "note_id", "author_id", "attending_id", F.date_sub("run_day", F.col("back")).alias("run_day"), *earlier, *KEPT_COLUMNS
    )


def write_research_copy(rows: DataFrame, secret: bytes, location: str) -> None:
    """Write the copy, dealt out and sorted by patient: files in the order of the
    extracts would tell the days that were moved."""
    copy = without_identities(rows, secret)
    copy.repartitionByRange("patient_id", "note_id").sortWithinPartitions("patient_id", "note_id").write.mode("overwrite").parquet(location)
