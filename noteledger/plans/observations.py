"""Attestation and service lookups from note observations.

An observation counts for a note when it is owned by the note, recorded on the
note's patient and chart, not cancelled, and recorded after the lookback
cutoff (no upper bound).  An attestation is such an observation of an item
whose folded name starts with the attestation prefix; the service is the
smallest active pick-list value under such an observation of the service item.

Observations are read once: both item kinds are selected together, joined to
the notes of interest, and aggregated per note before being joined back, so
the notes' row count never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings
from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import fold_literal, fold_text, yes_no
from noteledger.operators.filters import starts_with_folded


def item_kinds(t, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Catalog items that are attestation or service items, flagged."""
    is_attest = starts_with_folded("Name", settings.attestation_item_prefix)
    is_service = fold_text("Name") == fold_literal(settings.service_item_name)
    return t.obs_catalog_item.where(is_attest | is_service).select(
        F.col("GUID").alias("item_GUID"),
        is_attest.alias("is_attest"),
        is_service.alias("is_service"),
    )


def relevant_observations(t, cutoff: Column, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Uncancelled observations of attestation or service items recorded after
    ``cutoff`` (a literal lower bound)."""
    obs = t.observation_param.where(
        (F.col("IsCanceled") == 0) & (F.col("RecordedDtm") > cutoff)
    ).select(
        "ObservationGUID", "ObservationDocumentGUID", F.col("ClientGUID").alias("o_ClientGUID"),
        F.col("ChartGUID").alias("o_ChartGUID"), "OwnerGUID", "ObsMasterItemGUID", "RecordedDtm",
    )
    kinds = item_kinds(t, settings)
    return obs.join(kinds, obs["ObsMasterItemGUID"] == kinds["item_GUID"]).drop("item_GUID")


def active_values(t) -> DataFrame:
    return t.obs_list_value.where(
        (F.col("Active") == 1) & F.col("Value").isNotNull()
    ).select(F.col("ClientGUID").alias("lv_ClientGUID"), "ParentGUID", "Value")


def observation_summary(t, keys: DataFrame, key_cols: Sequence[str], cutoff: Column, row_cutoff: Column | None = None, settings: ExtractSettings = SETTINGS, known_by: Column | None = None) -> DataFrame:
    """Per row of ``keys`` (distinct; columns ``key_cols`` ending with
    ClientGUID, ChartGUID, DocumentGUID): ``attested`` (bool),
    ``n_attestations``, ``Service`` (smallest value) and ``n_values``
    (distinct values).  ``cutoff`` is a literal lower bound on RecordedDtm;
    ``row_cutoff``, an expression over ``keys``, is the exact per-row bound, and
    ``known_by`` an upper one (null: none), for runs that know less than today."""
    obs = relevant_observations(t, cutoff, settings)
    cond = (
        (obs["o_ClientGUID"] == keys["ClientGUID"])
        & (obs["o_ChartGUID"] == keys["ChartGUID"])
        & (obs["OwnerGUID"] == keys["DocumentGUID"])
    )
    if row_cutoff is not None:
        cond = cond & (obs["RecordedDtm"] > row_cutoff)
    if known_by is not None:
        cond = cond & (known_by.isNull() | (obs["RecordedDtm"] <= known_by))
    o = keys.join(obs, cond)
    lv = active_values(t)
    o = o.join(
        lv,
        o["is_service"]
        & (o["o_ClientGUID"] == lv["lv_ClientGUID"])
        & (o["ObservationDocumentGUID"] == lv["ParentGUID"]),
        "left",
    )
    return o.groupBy(*key_cols).agg(
        F.max("is_attest").alias("attested"),
        F.count_distinct(F.when(F.col("is_attest"), F.col("ObservationGUID"))).alias("n_attestations"),
        F.min("Value").alias("Service"),
        F.count_distinct("Value").alias("n_values"),
    )


def observation_periods(t, clock: RunClock) -> DataFrame:
    """Per note with observations: until when runs find an attestation
    (``attested_until``) and each of its service values (``services``).

    An observation counts while it is younger than the lookback, so its latest
    time decides; one row per note answers for every day of a range.
    """
    obs, lv = relevant_observations(t, clock.earliest_lookback(), clock.settings), active_values(t)
    o = obs.join(
        lv, obs["is_service"] & (obs["o_ClientGUID"] == lv["lv_ClientGUID"]) & (obs["ObservationDocumentGUID"] == lv["ParentGUID"]), "left"
    )
    note = ["OwnerGUID", "o_ClientGUID", "o_ChartGUID"]
    values = o.groupBy(*note, "Value").agg(
        F.max(F.when(F.col("is_attest"), F.col("RecordedDtm"))).alias("attested"), F.max("RecordedDtm").alias("until")
    )
    return values.groupBy(*note).agg(
        F.max("attested").alias("attested_until"),
        F.collect_list(F.when(F.col("Value").isNotNull(), F.struct("Value", "until"))).alias("services"),
    )


def observed_at(rows: DataFrame, clock: RunClock) -> DataFrame:
    """``Attestation_Present`` and ``Service`` at the run of each row's day, from
    the columns of ``observation_periods``."""
    cutoff = clock.lookback(F.col("run_day"))
    valid = F.filter("services", lambda s: s["until"] > cutoff)
    return rows.withColumns({
        "Attestation_Present": yes_no(F.coalesce(F.col("attested_until") > cutoff, F.lit(False))),
        "Service": F.array_min(F.transform(valid, lambda s: s["Value"])),
    }).drop("attested_until", "services")


def enrich_with_observations(rows: DataFrame, t, clock: RunClock) -> DataFrame:
    """Add ``Attestation_Present`` and ``Service`` to latest-status rows
    without changing their count."""
    day_cols = ["run_day"] if "run_day" in rows.columns else []
    key_cols = day_cols + ["ClientGUID", "ChartGUID", "DocumentGUID"]
    keys = rows.select(*key_cols).distinct()
    row_cutoff = None if clock.runs.single else clock.lookback(keys["run_day"])
    cutoff = clock.earliest_lookback() if not clock.runs.single else clock.lookback(F.lit(None))
    summary = observation_summary(t, keys, key_cols, cutoff, row_cutoff, clock.settings).select(
        *key_cols, "attested", "Service"
    )
    out = rows.join(summary, key_cols, "left")
    return out.withColumn("Attestation_Present", yes_no(F.col("attested") == F.lit(True))).drop(
        "attested"
    )


def _all_notes_summary(t, clock: RunClock) -> DataFrame:
    notes = t.client_document.select(
        F.col("GUID").alias("DocumentGUID"), "ClientGUID", "ChartGUID"
    )
    keys = notes.select("ClientGUID", "ChartGUID", "DocumentGUID").distinct()
    summary = observation_summary(
        t, keys, ["ClientGUID", "ChartGUID", "DocumentGUID"],
        clock.lookback(clock.single_day()), None, clock.settings,
    )
    return notes.join(summary, ["ClientGUID", "ChartGUID", "DocumentGUID"], "left")


def note_attestation_flags(t, clock: RunClock) -> DataFrame:
    """Every note: whether a qualifying attestation exists, and how many."""
    s = _all_notes_summary(t, clock)
    return s.select(
        "DocumentGUID",
        yes_no(F.col("attested") == F.lit(True)).alias("Attestation_Present"),
        F.coalesce(F.col("n_attestations"), F.lit(0)).cast("bigint").alias("n_attestations"),
    )


def note_service_values(t, clock: RunClock) -> DataFrame:
    """Every note: the smallest active service value, and the number of
    distinct such values."""
    s = _all_notes_summary(t, clock)
    return s.select(
        "DocumentGUID",
        "Service",
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
    )
