"""Which source files a result was made from, and which days new files affect.

The source tables grow by whole files.  A new file's rows tell the notes and
accounts they belong to, and the change log tells on which days those occur.  So
only the new files are read whole, and only a few columns of the rest.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.sources.tables import SCHEMAS, Tables

#: Tables about accounts, and their column with the account.
ACCOUNT_TABLES = {"care_provider": "GUID", "provider_ident": "ProviderGUID", "user_account": "GUID", "group_membership": "UserGUID"}
#: Tables that any note may depend on.
DICTIONARIES = {"care_document_type", "review_category", "obs_catalog_item"}
UNUSED = {"coding_event"}


def source_files(t: Tables) -> DataFrame | None:
    """The files of the tables that extracts are made from, with size and time of
    change; None if no table has files."""
    listed = [
        t.spark.read.format("binaryFile").load(files).select(F.lit(name).alias("source"), "path", "length", "modificationTime")
        for name in SCHEMAS if name not in UNUSED and (files := sorted(t[name].inputFiles()))
    ]
    return reduce(DataFrame.unionByName, listed) if listed else None


def affected_days(t: Tables, before: DataFrame, now: DataFrame) -> set[date] | None:
    """The days whose extracts may differ since ``before``; None for all, if files
    have changed or gone, or a dictionary has grown."""
    if not before.join(now, before.columns, "left_anti").isEmpty():
        return None
    new: dict[str, list[str]] = {}
    for r in now.join(before, "path", "left_anti").collect():
        new.setdefault(r["source"], []).append(r["path"])
    if DICTIONARIES & set(new):
        return None

    def added(name: str) -> DataFrame:
        return t.spark.read.schema(SCHEMAS[name]).parquet(*new.get(name, [])) if name in new else t.spark.createDataFrame([], SCHEMAS[name])

    def keys(*columns: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, columns).toDF("key").distinct()

    found = [added("document_history").select("HistoryDtm")]
    log, notes, owned = t.document_history, t.client_document, []
    accounts = [added(name).select(column) for name, column in ACCOUNT_TABLES.items() if name in new]
    if accounts:
        people = keys(*accounts)
        found.append(log.join(people, F.col("UserGUID") == F.col("key"), "left_semi").select("HistoryDtm"))
        owned.append(notes.join(people, F.col("AuthoredProviderGUID") == F.col("key"), "left_semi").select("GUID"))
    if "client_visit" in new:
        owned.append(notes.join(keys(added("client_visit").select("GUID")), F.col("ClientVisitGUID") == F.col("key"), "left_semi").select("GUID"))
    if "client_document" in new:
        owned.append(added("client_document").select("GUID"))
    if "observation_param" in new:
        owned.append(added("observation_param").select("OwnerGUID"))
    if "obs_list_value" in new:
        parents = keys(added("obs_list_value").select("ParentGUID"))
        owned.append(t.observation_param.join(parents, F.col("ObservationDocumentGUID") == F.col("key"), "left_semi").select("OwnerGUID"))
    if owned:
        found.append(log.join(keys(*owned), F.col("ClientDocGUID") == F.col("key"), "left_semi").select("HistoryDtm"))
    days = reduce(DataFrame.union, found).select(F.to_date("HistoryDtm").alias("day")).distinct()
    return {r["day"] for r in days.collect()}
