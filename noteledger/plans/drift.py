"""Why a rerun of an old day gives other extract rows than its first run.

A later run tests accounts, memberships and lookbacks at a later instant, and
knows observations that were recorded meanwhile.  The days are computed in
several versions that change one of these at a time; the first version that
changes a note's rows gives the cause.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings, RunDays
from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import yes_no
from noteledger.operators.reduce import distinct_rows
from noteledger.plans.activity import NOTE_KEYS, activity_rows, latest_rows, note_changes, within_lookback
from noteledger.plans.extract import EXTRACT_COLUMNS
from noteledger.plans.observations import observation_summary

#: What tells the extract rows of a day apart: the note, a digest of the columns that come
#: with its changes, and what its observations add.  The window's bounds depend on the day.
ROW = ["DocumentGUID", "digest", "Attestation_Present", "Service"]
#: Rules that a rerun tests later, in the order in which they change.
CAUSES = {"account": "account_expiry", "membership": "membership_change", "lookback": "lookback_cutoff", "observations": "new_observation"}


def _digested(activity: DataFrame) -> DataFrame:
    """Activity rows with a digest instead of the columns that are only compared."""
    compared = [F.col(c).cast("string") for c in EXTRACT_COLUMNS if c in activity.columns]
    digest = F.unhex(F.md5(F.to_json(F.array(*compared))))  # JSON tells null from text
    return activity.select("run_day", *NOTE_KEYS, "Signed_Date", digest.alias("digest"))


def extract_versions(t, runs: RunDays, delay_days: int, stage: Callable[[DataFrame], DataFrame], settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Distinct extract rows (as ``ROW``) of every day and ``version``: 0 is the
    first run, and each further one tests one more of the rules ``delay_days`` later.

    The change log, notes and visits are read once for all versions, and so are
    the observations.
    """
    rules = list(CAUSES)
    clocks = [RunClock(runs, settings, {rule: delay_days for rule in rules[:k]}) for k in range(len(rules) + 1)]
    changes = stage(note_changes(t, clocks[0]))
    versions = [
        latest_rows(_digested(activity_rows(t, clock, changes.where(within_lookback(clock))))).withColumn("version", F.lit(k))
        for k, clock in enumerate(clocks)
    ]
    latest = stage(reduce(DataFrame.unionByName, versions))

    day, version = F.col("run_day"), F.col("version")
    key_columns = ["version", "run_day", "ClientGUID", "ChartGUID", "DocumentGUID"]
    keys = latest.select(*key_columns).distinct()
    later = version >= 1 + rules.index("lookback")
    cutoff = F.when(later, clocks[-1].lookback(day)).otherwise(clocks[0].lookback(day))
    # The first runs know the observations recorded by then.
    known_by = F.when(version < len(rules), clocks[0].as_of(day))
    found = observation_summary(t, keys, key_columns, clocks[0].earliest_lookback(), cutoff, settings, known_by)
    rows = latest.join(found.select(*key_columns, "attested", "Service"), key_columns, "left")
    rows = rows.withColumn("Attestation_Present", yes_no(F.col("attested") == F.lit(True)))
    return distinct_rows(rows.select(*ROW, "run_day", "version"))


def drift_reasons(versions: DataFrame) -> DataFrame:
    """One row per day and note whose rows in the first and the last version
    differ: ``cause``, and the number of rows found ``only_first`` and
    ``only_rerun``."""
    last = len(CAUSES)
    rows = versions.groupBy(*[c for c in versions.columns if c != "version"]).agg(F.collect_set("version").alias("in"))

    def has(version: int):
        return F.array_contains("in", version)

    changed = F.coalesce(*[F.when(F.max(has(k) != has(k + 1)), F.lit(cause)) for k, cause in enumerate(CAUSES.values())])
    return (
        rows.groupBy("run_day", "DocumentGUID")
        .agg(changed.alias("cause"), F.count_if(has(0) & ~has(last)).alias("only_first"), F.count_if(has(last) & ~has(0)).alias("only_rerun"))
        .where("only_first + only_rerun > 0")
    )
