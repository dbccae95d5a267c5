"""Date windows and the snapshot days they are relative to."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from basketcast.functions.days import date_sql, last_period_end, add_days, utc_date_sql

# The number of days after a snapshot for which purchases are predicted.
HORIZON_DAYS = 30

# The number of daily snapshots to maintain: one for each day of the prediction horizon.
SNAPSHOT_DAYS = 30

# A set of snapshot days is encoded as a bitmask that must fit in one bigint.
MAX_SNAPSHOTS = 62


@dataclass(frozen=True)
class DateWindow:
    """A window of ``length`` days ending ``lag`` days before a snapshot day.

    If ``grace`` is set, a line is included only if it was received at most that many days after
    the snapshot day, which gives a point-in-time view of the window.
    """

    name: str
    length: int
    lag: int = 0
    grace: int | None = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and f"_{self.name}".isidentifier()):
            raise ValueError(
                f"window name {self.name!r} cannot be part of a column name"
            )
        if self.length < 1:
            raise ValueError(f"window {self.name!r} must be at least one day long")

    def first_day(self, as_of: date) -> date:
        return add_days(as_of, 1 - self.lag - self.length)

    def last_day(self, as_of: date) -> date:
        return add_days(as_of, -self.lag)

    def bounds(self, as_of: date) -> tuple[date, date]:
        return self.first_day(as_of), self.last_day(as_of)


def last_days(length: int) -> DateWindow:
    """Return a trailing window of ``length`` days ending on the snapshot day."""
    return DateWindow(f"{length}d", length)


def next_days(length: int = HORIZON_DAYS) -> DateWindow:
    """Return a forward-looking window of ``length`` days starting the day after the snapshot."""
    return DateWindow(f"next_{length}d", length, lag=-length)


# The four feature windows. "1yr" is the 30-day prediction horizon shifted back by 365 days.
WINDOWS = {
    "30d": last_days(30),
    "60d": last_days(60),
    "90d": last_days(90),
    "1yr": DateWindow("1yr", HORIZON_DAYS, lag=365 - HORIZON_DAYS),
}


def resolve_window(window: str | DateWindow | None) -> DateWindow:
    if isinstance(window, DateWindow):
        return window
    if window not in WINDOWS:
        raise ValueError(
            f"unknown window {window!r}: choose one of {', '.join(WINDOWS)}"
        )
    return WINDOWS[window]


@dataclass(frozen=True)
class SnapshotDays:
    """A zero-indexed series of ``count`` snapshot days, ``step`` days apart, ending on ``last``."""

    last: date
    count: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.count < 1 or self.step < 1:
            raise ValueError("count and step must be at least 1")

    @classmethod
    def runs(
        cls, days: Iterable[date], max_length: int = MAX_SNAPSHOTS
    ) -> list[SnapshotDays]:
        """Group ``days`` into contiguous ranges of at most ``max_length`` days."""
        ranges: list[SnapshotDays] = []
        for day in sorted(set(days)):
            can_extend = (
                ranges
                and ranges[-1].last == add_days(day, -1)
                and ranges[-1].count < max_length
            )
            ranges.append(cls(day, ranges.pop().count + 1 if can_extend else 1))
        return ranges

    @classmethod
    def period_ends(cls, length: int, start_date: date, end_date: date) -> SnapshotDays:
        """Return the days in the inclusive range whose day number is a multiple of ``length``.

        If there are none, fall back to the last such day before ``start_date``.
        """
        last_snapshot = last_period_end(length, end_date)
        return cls(
            last_snapshot,
            max((last_snapshot - start_date).days, 0) // length + 1,
            length,
        )

    @property
    def first(self) -> date:
        return add_days(self.last, -self.step * (self.count - 1))

    @property
    def dates(self) -> list[date]:
        return [add_days(self.first, self.step * index) for index in range(self.count)]

    def chunks(self, size: int = MAX_SNAPSHOTS) -> Iterator[SnapshotDays]:
        dates = self.dates
        for start in range(0, self.count, size):
            chunk = dates[start : start + size]
            yield SnapshotDays(chunk[-1], len(chunk), self.step)

    def date_sql(self, index_expr: str) -> str:
        """Return SQL for the date of the snapshot at the given index."""
        return f"date_add({date_sql(self.first)}, {index_expr} * {self.step})"

    def number_sql(self, day: str, offset: int = 0) -> str:
        """Return SQL for the first snapshot index on or after ``day + offset``, else ``count``."""
        index_expr = (
            f"greatest(datediff({day}, {date_sql(add_days(self.first, -offset))}), 0)"
        )
        if self.step > 1:
            index_expr = (
                f"CAST(({index_expr} + {self.step - 1}) DIV {self.step} AS INT)"
            )
        return f"least({index_expr}, {self.count})"

    def mask_sql(self, window: DateWindow) -> str:
        """Return SQL for a bigint bitmask of the snapshots whose ``window`` contains the line."""
        if self.count > MAX_SNAPSHOTS:
            raise ValueError(
                f"a mask holds at most {MAX_SNAPSHOTS} snapshots; use chunks()"
            )
        start_index = self.number_sql("day", window.lag)
        if window.grace is not None:
            arrival_index = self.number_sql(utc_date_sql("received_at"), -window.grace)
            start_index = f"greatest({start_index}, {arrival_index})"
        end_index = self.number_sql("day", window.lag + window.length)
        return (
            f"greatest(shiftleft(1L, {end_index}) - shiftleft(1L, {start_index}), 0L)"
        )
