"""Business constants and the run clock of the daily extract.

Every constant the reports depend on lives here, in one frozen object, so a
deployment can change a value (for example the umbrella signature group) in a
single place.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta

# Default run instant: 06:00 on the day after the last day of the change log
# that ships with the repository's examples.  Production callers pass their own.
DEFAULT_AS_OF = datetime(2026, 3, 2, 6, 0, 0)

# Occupations whose notes are billable and therefore reported.
BILLABLE_OCCUPATIONS = (
    "Clinical Psychologist",
    "Physician",
    "Physician Assistant",
    "Licensed Clinical Social Worker",
    "Nurse Practitioner",
    "Attending",
    "Resident",
)

# Labels of the change-log status codes 0-9; any other code (or null) is
# shown as UNKNOWN_STATUS_LABEL.
STATUS_LABELS = {
    0: "No Document status",
    1: "Incomplete,Appended",
    2: "Complete,Appended",
    3: "Final,Appended",
    4: "Appended",
    5: "Incomplete",
    6: "Complete",
    7: "Final",
    8: "Cancelled",
    9: "In-Progress",
}
UNKNOWN_STATUS_LABEL = "Check SCM"

# Codes that mean a note is signed off, and those that mean it is not; others say neither.
FINISHED_CODES = (2, 3, 6, 7)
UNFINISHED_CODES = (1, 5, 9)

# Status labels that mean a note is signed off (final or complete).
FINISHED_LABELS = ("Final", "Complete", "Final,Appended", "Complete,Appended")


@dataclass(frozen=True)
class ExtractSettings:
    """Constants of the note extract.  Text settings compare folded."""

    billable_occupations: tuple = BILLABLE_OCCUPATIONS
    primary_id_type: str = "Primary ID"
    excluded_id_prefix: str = "OUTREF"
    umbrella_group: str = "Affiliated Physicians Group"
    sentinel_prefix: str = "No_Security_Group_Besides_"
    attending_occupation: str = "Attending"
    resident_occupation: str = "Resident"
    open_visit_status: str = "ADM"
    entry_types: tuple = (1, 4)
    archive_remap: tuple = (99, 0)
    lookback_days: int = 365
    account_grace_days: int = 1
    attestation_item_prefix: str = "uk attending attest stmt"
    service_item_name: str = "md doc document topic 2 rd"
    status_labels: dict = field(default_factory=lambda: dict(STATUS_LABELS))
    unknown_status_label: str = UNKNOWN_STATUS_LABEL

    @property
    def no_division(self) -> str:
        """Division shown for a user with no group besides the umbrella."""
        return self.sentinel_prefix + self.umbrella_group

    def with_(self, **changes) -> "ExtractSettings":
        return replace(self, **changes)


SETTINGS = ExtractSettings()


@dataclass(frozen=True)
class RunDays:
    """The days one run reports on.

    A daily run reports on the day before its run instant ``as_of``: the window
    is that day 00:00:00 to 23:59:59 (a change in the final fraction of the
    last second belongs to no day), and every "within the last year" test
    looks back ``lookback_days`` from ``as_of``.  A backfill is the same
    computation for each day of a range, with ``as_of`` = day + 1 at
    ``run_time``.
    """

    first_day: date
    last_day: date
    run_time: time = time(6, 0, 0)
    # Days between the normal run (the morning after) and this run: a rerun of
    # an old day sees later account expiries, memberships and lookback cutoffs.
    rerun_delay_days: int = 0
    # First and last instant of the changes to report (both included), where
    # a one-day run should cover another span than its day.
    window: tuple[datetime, datetime] | None = None

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError("last_day precedes first_day")
        if self.rerun_delay_days < 0:
            raise ValueError("rerun_delay_days must not be negative")
        if self.window and (not self.single or self.window[1] < self.window[0]):
            raise ValueError("a window needs a one-day run and must not end before it starts")

    @classmethod
    def for_as_of(cls, as_of: datetime | None = None, window: tuple[datetime, datetime] | None = None) -> "RunDays":
        as_of = as_of or DEFAULT_AS_OF
        day = as_of.date() - timedelta(days=1)
        return cls(day, day, as_of.time(), window=window)

    @property
    def single(self) -> bool:
        return self.first_day == self.last_day

    def days(self) -> list[date]:
        n = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=i) for i in range(n)]

    def as_of_for(self, day: date) -> datetime:
        return datetime.combine(day + timedelta(days=1 + self.rerun_delay_days), self.run_time)

    @property
    def as_of(self) -> datetime:
        """Run instant of a single-day run."""
        if not self.single:
            raise ValueError("as_of is defined for single-day runs only")
        return self.as_of_for(self.first_day)

    @property
    def window_start(self) -> datetime:
        return self.window[0] if self.window else datetime.combine(self.first_day, time(0))

    @property
    def window_end(self) -> datetime:
        return self.window[1] if self.window else datetime.combine(self.last_day, time(23, 59, 59))

    def earliest_lookback(self, settings: ExtractSettings = SETTINGS) -> datetime:
        """Lookback cutoff of the first day: a bound valid for every day."""
        return self.as_of_for(self.first_day) - timedelta(days=settings.lookback_days)

    def subset(self, days: list[date]) -> list["RunDays"]:
        """Split the given days into contiguous sub-ranges with this run time."""
        out: list[RunDays] = []
        for d in sorted(set(days)):
            if out and out[-1].last_day + timedelta(days=1) == d:
                out[-1] = RunDays(out[-1].first_day, d, self.run_time, self.rerun_delay_days)
            else:
                out.append(RunDays(d, d, self.run_time, self.rerun_delay_days))
        return out
