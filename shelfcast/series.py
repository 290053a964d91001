"""Core types shared by all operators: a panel's column specification and a date range."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

DAY = 1
WEEK = 7
WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52

SERIES_KEYS = ("store_number", "category_name")


@dataclass(frozen=True)
class SeriesSpec:
    """The columns of a long-format time series table and its period length in days."""

    keys: tuple[str, ...]
    time: str
    value: str
    step: int = WEEK

    def of(self, value: str) -> SeriesSpec:
        """Return a copy with a different value column."""
        return replace(self, value=value)

    def split_by(self, *keys: str) -> SeriesSpec:
        """Return a copy with additional key columns."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a panel row."""
        return [*self.keys, self.time]

    @property
    def ordered(self) -> WindowSpec:
        """A per-series window ordered by time. One row per period keeps partitions bounded."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def around(self, periods: int) -> WindowSpec:
        """Return a centered window with ``periods`` rows on either side of the current row."""
        return self.ordered.rowsBetween(-periods, periods)

    @property
    def so_far(self) -> WindowSpec:
        """An expanding window from the start of the series through the current period."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """A window over the entire series, kept ordered to share a sort with the other frames."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


DAILY = SeriesSpec(SERIES_KEYS, "date", "daily_sales", DAY)
WEEKLY = SeriesSpec(SERIES_KEYS, "week_start", "weekly_sales", WEEK)


@dataclass(frozen=True)
class Span:
    """An inclusive range of consecutive ``step``-day periods, identified by their start dates."""

    first: date
    last: date
    step: int = WEEK

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the span ends on {self.last}, before it starts on {self.first}"
            )
        if (self.last - self.first).days % self.step:
            raise ValueError(
                f"{self.last} is not on the {self.step}-day grid of {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days // self.step + 1

    def __getitem__(self, index: int) -> date:
        return self.first + timedelta(range(len(self))[index] * self.step)

    @property
    def days(self) -> Span:
        """The daily span covering all of these periods."""
        return Span(self.first, self.last + timedelta(self.step - 1), DAY)

    def through(self, last: date) -> Span:
        """Return a copy whose final period starts on ``last``."""
        return replace(self, last=last)

    def following(self, periods: int) -> Span:
        """Return a span of the given length that starts immediately after this one."""
        step = timedelta(self.step)
        return Span(self.last + step, self.last + periods * step, self.step)

    def covers(self, day: str | Column) -> Column:
        """Test whether a date is in the span, using plain bounds for Parquet predicate pushdown."""
        day = F.col(day) if isinstance(day, str) else day
        return day.between(self.first, self.days.last)


def year_span(first_year: int, last_year: int) -> Span:
    """Return the daily span covering an inclusive range of calendar years."""
    return Span(date(first_year, 1, 1), date(last_year, 12, 31), DAY)


def monday_of(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(day.weekday())
