"""Declared schemas of the twelve source tables and a typed reader.

Keys are 16-digit identifiers above 2^53, so they are read as ``bigint`` and
never pass through a double.  Times are zoneless wall-clock values
(``timestamp_ntz``).  Reading with a declared schema means a scan reads only
the columns a plan needs (column pruning) and that a table written with
another physical type fails loudly instead of silently changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "care_provider": "GUID bigint, DisplayName string, Active int",
    "provider_ident": "ProviderGUID bigint, IDCode string, ProviderIDTypeCode string, Active int",
    "user_account": "GUID bigint, OccupationCode string, ExpiryDtm timestamp_ntz, Active int",
    "group_membership": (
        "UserGUID bigint, SignatureGroupGUID bigint, GroupDescription string, "
        "ExpiryDtm timestamp_ntz"
    ),
    "client_visit": (
        "GUID bigint, ClientGUID bigint, ChartGUID bigint, VisitIDCode string, "
        "IDCode string, ClientDisplayName string, ArcType int, VisitStatus string, "
        "DischargeDtm timestamp_ntz, CloseDtm timestamp_ntz"
    ),
    "client_document": (
        "GUID bigint, ClientGUID bigint, ChartGUID bigint, ClientVisitGUID bigint, "
        "PatCareDocGUID bigint, AuthoredProviderGUID bigint, DocumentName string, "
        "AuthoredDtm timestamp_ntz, ServiceDtmUTC timestamp_ntz, ArcType int, "
        "IsCanceled int, EntryType int"
    ),
    "care_document_type": "GUID bigint, DocReviewCategoryGUID bigint",
    "document_history": (
        "GUID bigint, ClientGUID bigint, ClientDocGUID bigint, UserGUID bigint, "
        "HistoryDtm timestamp_ntz, CreatedWhen timestamp_ntz, ArcType int, "
        "DocumentStatusType int"
    ),
    "review_category": (
        "GUID bigint, SubCategoryName string, MasterCategoryName string, Active int"
    ),
    "observation_param": (
        "ObservationGUID bigint, ObservationDocumentGUID bigint, ClientGUID bigint, "
        "ChartGUID bigint, OwnerGUID bigint, ObsMasterItemGUID bigint, "
        "RecordedDtm timestamp_ntz, IsCanceled int"
    ),
    "obs_catalog_item": "GUID bigint, Name string",
    "obs_list_value": "ClientGUID bigint, ParentGUID bigint, Value string, Active int",
    "coding_event": "ClientVisitGUID bigint, CodedDtm timestamp_ntz",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    """Location of a table: ``<base_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared column types.

    The Parquet reader is given the declared schema, so only declared columns
    exist in the plan, scans read only the columns a plan uses, and a file
    whose physical type disagrees with the declaration fails at read time
    instead of silently changing results.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(location)


class Tables:
    """Lazily read source tables of one folder, each read once per instance.

    DataFrames are cheap descriptions of a scan, so caching the objects only
    avoids repeated schema resolution; Spark still prunes columns and pushes
    filters per plan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(f"unknown table {name!r}")
            self._frames[name] = read_table(
                self.spark, table_path(self.base_dir, name), name
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set in which ``name`` is replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.base_dir, frames)
