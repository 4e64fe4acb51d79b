"""Run-clock expressions: window bounds and lookback cutoffs as columns.

A run covers one or more days.  For a single day every bound is a literal, so
Catalyst folds it and pushes the change-log window into the Parquet scan.  For
a range of days the bounds are computed per row from the row's ``run_day``,
which lets one plan (one scan of each table) produce every day of a backfill.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noteledger.config import SETTINGS, ExtractSettings, RunDays
from noteledger.functions.expressions import date_lit, ts_lit


def interval_seconds(seconds: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def interval_days(days: int) -> Column:
    return F.make_dt_interval(F.lit(days))


class RunClock:
    """Column forms of the run parameters of ``RunDays``.

    ``F`` is midnight starting the reported day, ``T = F + 23:59:59``, ``as_of``
    is the run instant and ``L = as_of - lookback``.
    """

    def __init__(self, runs: RunDays, settings: ExtractSettings = SETTINGS, delays: dict[str, int] | None = None):
        """``delays`` sets single rules to an instant some days after the run:
        ``account`` expiries, ``membership`` expiries or the ``lookback``."""
        self.runs = runs
        self.settings = settings
        self.delays = delays or {}

    # --- the reported day of a change-log row -------------------------------
    def in_window(self, history_dtm: Column) -> Column:
        """Closed daily window(s) on the change time.

        The outer bounds are literals (pushed to the scan); for a range the
        time of day must also be at most 23:59:59, so a change in the final
        fraction of a second belongs to no day.
        """
        bounded = history_dtm.between(ts_lit(self.runs.window_start), ts_lit(self.runs.window_end))
        if self.runs.single:
            return bounded
        day_start = F.to_date(history_dtm).cast("timestamp_ntz")
        return bounded & (history_dtm <= day_start + interval_seconds(86399))

    def restrict_days(self, history: DataFrame) -> DataFrame:
        """Rows of the run's window; when the change log is laid out in
        ``day=`` partitions, the day bounds also prune whole folders."""
        if "day" in history.columns:
            history = history.where(
                F.col("day").between(date_lit(self.runs.window_start.date()), date_lit(self.runs.window_end.date()))
            )
        return history.where(self.in_window(F.col("HistoryDtm")))

    def single_day(self) -> Column:
        """The reported day of a one-day clock (a literal); reports that
        describe one run instant reject a range clock."""
        if not self.runs.single:
            raise ValueError("this report runs for one day; got a range of days")
        return date_lit(self.runs.first_day)

    def run_day(self, history_dtm: Column) -> Column:
        """The reported day of an in-window change."""
        if self.runs.single:
            return date_lit(self.runs.first_day)
        return F.to_date(history_dtm)

    # --- parameters of a reported day ---------------------------------------
    def window_start(self, run_day: Column) -> Column:
        if self.runs.single:
            return ts_lit(self.runs.window_start)
        return run_day.cast("timestamp_ntz")

    def window_end(self, run_day: Column) -> Column:
        if self.runs.single:
            return ts_lit(self.runs.window_end)
        return self.window_start(run_day) + interval_seconds(86399)

    def as_of(self, run_day: Column, rule: str = "") -> Column:
        """The run instant, or the one at which a ``rule`` is tested."""
        delay = self.delays.get(rule, 0)
        if self.runs.single:
            return ts_lit(self.runs.as_of + timedelta(days=delay))
        t = self.runs.run_time
        offset = 86400 * (1 + self.runs.rerun_delay_days + delay) + t.hour * 3600 + t.minute * 60 + t.second
        start = self.window_start(run_day) + interval_seconds(offset)
        if t.microsecond:
            start = start + F.make_interval(
                F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0),
                F.lit(t.microsecond / 1e6).cast("decimal(8,6)"),
            )
        return start

    def lookback(self, run_day: Column) -> Column:
        if self.runs.single:
            return ts_lit(self.runs.as_of + timedelta(days=self.delays.get("lookback", 0) - self.settings.lookback_days))
        return self.as_of(run_day, "lookback") - interval_days(self.settings.lookback_days)

    def earliest_lookback(self) -> Column:
        """The smallest lookback cutoff of the run: a safe pre-filter bound."""
        return ts_lit(self.runs.earliest_lookback(self.settings))

    def account_valid(self, expiry: Column, run_day: Column) -> Column:
        """Account not expired: expiry null, or after both ``as_of`` minus the
        grace period and the window start."""
        grace = interval_days(self.settings.account_grace_days)
        return expiry.isNull() | (
            (expiry > self.as_of(run_day, "account") - grace) & (expiry > self.window_start(run_day))
        )


def clock_for(as_of=None, settings: ExtractSettings = SETTINGS) -> RunClock:
    return RunClock(RunDays.for_as_of(as_of), settings)


def day_range(first_day: date, last_day: date, run_time=None, settings: ExtractSettings = SETTINGS) -> RunClock:
    kwargs = {} if run_time is None else {"run_time": run_time}
    return RunClock(RunDays(first_day, last_day, **kwargs), settings)
