"""The provider roster: who may appear as a note's author or attending signer.

A roster row is an active billable provider paired with one active primary
identifier (a provider with two identifiers has two rows), the occupation of
the provider's login account and one division: the smallest description of a
current signature group other than the umbrella group, or a sentinel when no
such group remains.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings
from noteledger.functions.clock import RunClock
from noteledger.functions.expressions import fold_literal, fold_text, ts_lit
from noteledger.operators.filters import in_list, starts_with_folded, unexpired

ROSTER_COLUMNS = ["GUID", "DisplayName", "IDCode", "OccupationCode", "Division"]


def roster_candidates(t, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Provider x primary identifier x account with every test that does not
    depend on the run instant.  Carries the account's ``ExpiryDtm`` so the
    instant-dependent test can be applied per run day."""
    provider = t.care_provider.where(F.col("Active") == 1).select("GUID", "DisplayName")
    ident = t.provider_ident.where(
        (F.col("Active") == 1)
        & (fold_text("ProviderIDTypeCode") == fold_literal(settings.primary_id_type))
        & F.col("IDCode").isNotNull()
        & ~starts_with_folded("IDCode", settings.excluded_id_prefix)
    ).select(F.col("ProviderGUID").alias("GUID"), "IDCode")
    account = t.user_account.where(
        (F.col("Active") == 1)
        & in_list("OccupationCode", settings.billable_occupations, folded=True)
    ).select("GUID", "OccupationCode", F.col("ExpiryDtm").alias("AccountExpiryDtm"))
    return provider.join(ident, "GUID").join(account, "GUID")


def division_memberships(t, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Memberships that can give a division: named, not the umbrella group."""
    return t.group_membership.where(
        F.col("GroupDescription").isNotNull()
        & (fold_text("GroupDescription") != fold_literal(settings.umbrella_group))
    ).select(F.col("UserGUID").alias("GUID"), "GroupDescription", "ExpiryDtm")


def divisions_at(t, as_of: Column, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Per user with a current division group: the smallest description and
    the number of distinct current descriptions (``as_of`` a literal)."""
    return (
        division_memberships(t, settings)
        .where(unexpired("ExpiryDtm", as_of))
        .groupBy("GUID")
        .agg(
            F.min("GroupDescription").alias("Division"),
            F.count_distinct("GroupDescription").alias("n_groups"),
        )
    )


def division_timeline(t, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Each user's division as a function of the run instant.

    A group counts while its membership has not expired, so the set of a
    user's groups only shrinks at expiry instants.  Rows
    ``(GUID, valid_after, valid_until, Division)`` cover the half-open
    intervals ``valid_after <= as_of < valid_until`` (nulls are unbounded);
    Division is null where no group is left.  Lets one plan look up divisions
    for many run days with an equi-join on GUID plus an interval test.
    """
    m = division_memberships(t, settings)
    # A description stays valid until its latest expiry (null = never expires).
    per_group = m.groupBy("GUID", "GroupDescription").agg(
        F.when(F.count(F.when(F.col("ExpiryDtm").isNull(), 1)) > 0, F.lit(None))
        .otherwise(F.max("ExpiryDtm"))
        .alias("until")
    )
    points = (
        per_group.select("GUID", F.col("until").alias("hi"))
        .where(F.col("hi").isNotNull())
        .unionByName(per_group.select("GUID").withColumn("hi", F.lit(None).cast("timestamp_ntz")))
        .distinct()
    )
    g = per_group.withColumnRenamed("GUID", "g_GUID")
    valid = g["until"].isNull() | (points["hi"].isNotNull() & (g["until"] >= points["hi"]))
    divisions = (
        points.join(g, (points["GUID"] == g["g_GUID"]) & valid, "left")
        .groupBy(points["GUID"], points["hi"])
        .agg(F.min("GroupDescription").alias("Division"))
    )
    w = Window.partitionBy("GUID").orderBy(F.col("hi").asc_nulls_last())
    return divisions.select(
        "GUID",
        F.lag("hi").over(w).alias("valid_after"),
        F.col("hi").alias("valid_until"),
        "Division",
    )


def roster_timeline(t, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """Roster candidates with the division of each stretch of time."""
    people = roster_candidates(t, settings).join(division_timeline(t, settings), "GUID", "left")
    return people.withColumn("Division", F.coalesce(F.col("Division"), F.lit(settings.no_division)))


def roster_with_divisions(t, clock: RunClock) -> DataFrame:
    """Roster candidates with their ``Division``, which holds for
    ``valid_after <= as_of < valid_until`` (nulls are unbounded).

    A one-day clock has one row per candidate, a range clock one for each
    stretch of time; the stretches don't overlap and leave no gap.
    """
    settings = clock.settings
    if not clock.runs.single:
        return roster_timeline(t, settings)
    unbounded = F.lit(None).cast("timestamp_ntz")
    div = divisions_at(t, clock.as_of(clock.single_day(), "membership"), settings).drop("n_groups")
    people = roster_candidates(t, settings).join(div, "GUID", "left")
    return people.withColumns({"valid_after": unbounded, "valid_until": unbounded, "Division": F.coalesce("Division", F.lit(settings.no_division))})


def holds_at(as_of: Column, after: Column, until: Column) -> Column:
    """Whether an instant lies in a stretch of the division timeline."""
    return (after.isNull() | (as_of >= after)) & (until.isNull() | (as_of < until))


def on_roster(people: DataFrame, clock: RunClock, run_day: Column, prefix: str = "") -> Column:
    """Whether a row of ``roster_with_divisions`` (columns under ``prefix``)
    holds at the run instant of ``run_day``."""
    in_time = holds_at(clock.as_of(run_day, "membership"), people[prefix + "valid_after"], people[prefix + "valid_until"])
    return clock.account_valid(people[prefix + "AccountExpiryDtm"], run_day) & in_time


def provider_roster(t, clock: RunClock, people: DataFrame | None = None) -> DataFrame:
    """Active billable providers with each primary identifier, occupation and
    one division, at the clock's run instant (single-day clock).  ``people``
    gives the ``roster_timeline``, if a caller has it for several instants."""
    people = roster_with_divisions(t, clock) if people is None else people
    return people.where(on_roster(people, clock, clock.single_day())).select(*ROSTER_COLUMNS)


def roster_history(t, first: datetime, last: datetime, settings: ExtractSettings = SETTINGS) -> DataFrame:
    """The roster as versions: each distinct row with the longest unbroken
    periods ``valid_from <= as_of < valid_to`` in which it belongs to the roster.

    Periods start at ``first`` at the earliest; ``valid_to`` is null for rows
    that still belong at ``last``.
    """
    people = roster_timeline(t, settings)
    # An account counts for the grace period after its expiry, and no longer
    # than until the day it expired on is the one reported.
    expiry = F.col("AccountExpiryDtm")
    reported = F.date_trunc("day", expiry - F.expr("interval 1 microsecond")).cast("timestamp_ntz") + F.expr("interval 2 days")
    end = F.least(F.least(expiry + F.make_dt_interval(F.lit(settings.account_grace_days)), reported), F.col("valid_until"))
    forever = ts_lit(datetime(9999, 12, 31))
    spans = people.select(
        "GUID", "DisplayName", "IDCode", "OccupationCode", "Division",
        F.greatest(F.coalesce("valid_after", ts_lit(first)), ts_lit(first)).alias("start"), F.coalesce(end, forever).alias("end"),
    ).where((F.col("start") < F.col("end")) & (F.col("start") <= ts_lit(last)))
    # Periods of equal rows that touch or overlap are one.
    order = Window.partitionBy(*ROSTER_COLUMNS).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn("period", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(*ROSTER_COLUMNS, "period").agg(F.min("start").alias("valid_from"), F.max("end").alias("end"))
    return merged.select(*ROSTER_COLUMNS, "valid_from", F.when(F.col("end") <= ts_lit(last), F.col("end")).alias("valid_to"))


def roster_as_known(versions: DataFrame, as_of: datetime) -> DataFrame:
    """The roster at an instant, from the versions of ``roster_history``."""
    return versions.where(holds_at(ts_lit(as_of), F.col("valid_from"), F.col("valid_to"))).select(*ROSTER_COLUMNS)


def user_divisions(t, clock: RunClock) -> DataFrame:
    """One division per user account (every account), with the number of
    distinct current division groups (0 with the sentinel)."""
    settings = clock.settings
    as_of = clock.as_of(clock.single_day())
    div = divisions_at(t, as_of, settings)
    return (
        t.user_account.select("GUID")
        .join(div, "GUID", "left")
        .select(
            "GUID",
            F.coalesce(F.col("Division"), F.lit(settings.no_division)).alias("Division"),
            F.coalesce(F.col("n_groups"), F.lit(0)).cast("int").alias("n_groups"),
        )
    )


def is_occupation(c, occupation: str) -> Column:
    return fold_text(c) == fold_literal(occupation)


def roster_attendings(t, clock: RunClock) -> DataFrame:
    """Roster rows whose occupation folds to the attending occupation."""
    r = provider_roster(t, clock)
    return r.where(is_occupation("OccupationCode", clock.settings.attending_occupation))


def roster_identifier_conflicts(t, clock: RunClock) -> DataFrame:
    """Providers with more than one roster row (several primary identifiers),
    which multiply every extract row they author or sign."""
    r = provider_roster(t, clock)
    return (
        r.groupBy("GUID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("IDCode").alias("n_codes"),
            F.min("IDCode").alias("min_code"),
            F.max("IDCode").alias("max_code"),
        )
        .where(F.col("n_rows") > 1)
    )


def roster_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two rosters without repeats, marked added, removed or kept.

    They are aligned with a full outer join on all five columns with null-safe
    equality."""
    a = before.select(
        *[F.col(c).alias("a_" + c) for c in ROSTER_COLUMNS], F.lit(True).alias("in_a")
    )
    b = after.select(
        *[F.col(c).alias("b_" + c) for c in ROSTER_COLUMNS], F.lit(True).alias("in_b")
    )
    cond = None
    for c in ROSTER_COLUMNS:
        term = F.col("a_" + c).eqNullSafe(F.col("b_" + c))
        cond = term if cond is None else cond & term
    j = a.join(b, cond, "full")
    cols = [F.coalesce(F.col("a_" + c), F.col("b_" + c)).alias(c) for c in ROSTER_COLUMNS]
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    change = F.when(in_a & in_b, "kept").when(in_b, "added").otherwise("removed")
    return j.select(*cols, in_a.alias("in_a"), in_b.alias("in_b"), change.alias("change"))
