"""Job configuration. All date ranges are derived from the configured years and the cutoff."""

from dataclasses import dataclass
from datetime import date, timedelta
from math import ceil

from shelfcast.series import (
    WEEKS_PER_QUARTER,
    WEEKS_PER_YEAR,
    Span,
    monday_of,
    year_span,
)


@dataclass(frozen=True)
class Settings:
    """Scope, date ranges and parameters of a forecasting run.

    Attributes:
        first_year, last_year: the calendar years whose sales are staged and modelled.
        stores, categories: if non-empty, limit staging to this subset of the roster and scope.
        cutoff: the Monday of the last training week; by default, chosen so that the last
            ``horizon`` complete weeks form the holdout.
        horizon: the number of weeks to evaluate and publish.
        level: the nominal coverage of prediction intervals.
        holiday_region: the region whose public holidays are modelled as effects.
        holiday_window: the number of weeks before and after a holiday eligible for separate effects.
        builtin_holidays: generate holidays from rules instead of reading ``region_holidays``.
        paydays: the days of the month flagged as paydays.
        ranking_since, ranking_size: the start year and number of entries for revenue rankings.
        backtests: the number of refit cutoffs used for backtesting and interval calibration.
        partition_grain: the partition granularity of stored tables: ``year``, ``month`` or ``day``.
        update_grain: the partition granularity of updatable tables; updates rewrite whole partitions.
    """

    first_year: int = 2017
    last_year: int = 2024
    stores: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    cutoff: date | None = None
    horizon: int = 12
    level: float = 0.9
    holiday_region: str = "US"
    holiday_window: int = 1
    builtin_holidays: bool = False
    paydays: tuple[int, ...] = (1, 15)
    ranking_since: int = 2020
    ranking_size: int = 10
    backtests: int = 4
    partition_grain: str = "year"
    update_grain: str = "month"

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError("the horizon must be at least one week")
        if self.cutoff is None:
            default_cutoff = self.complete_weeks.last - timedelta(weeks=self.horizon)
            object.__setattr__(self, "cutoff", default_cutoff)
        if self.cutoff != monday_of(self.cutoff):
            raise ValueError(f"the cutoff {self.cutoff} is not a Monday")
        if self.holdout.last > self.complete_weeks.last:
            raise ValueError(
                f"the holdout after {self.cutoff} runs past {self.last_year}"
            )

    @property
    def days(self) -> Span:
        """All days in the configured years."""
        return year_span(self.first_year, self.last_year)

    @property
    def weeks(self) -> Span:
        """All weeks overlapping the configured years, including partial weeks at either end."""
        return Span(monday_of(self.days.first), monday_of(self.days.last))

    @property
    def complete_weeks(self) -> Span:
        """The weeks that fall entirely within the configured years."""
        six_days = timedelta(6)
        return Span(
            monday_of(self.days.first + six_days), monday_of(self.days.last - six_days)
        )

    @property
    def training(self) -> Span:
        """The training weeks, up to and including the cutoff."""
        return self.complete_weeks.through(self.cutoff)

    @property
    def holdout(self) -> Span:
        """The weeks held out for model evaluation."""
        return self.training.following(self.horizon)

    @property
    def through_holdout(self) -> Span:
        """The training and holdout weeks combined."""
        return self.training.through(self.holdout.last)

    @property
    def published(self) -> Span:
        """The published forecast's weeks, from the first full week after the configured years."""
        return self.weeks.following(self.horizon)

    @property
    def coming_quarter(self) -> Span:
        """The weeks covered by future regressors: a quarter or the horizon, whichever is longer."""
        return self.weeks.following(max(WEEKS_PER_QUARTER, self.horizon))

    @property
    def backtest_cutoffs(self) -> list[date]:
        """The last training week of each backtest, one horizon apart and oldest first."""
        return self._cutoffs(weeks_apart=self.horizon)

    @property
    def yearly_cutoffs(self) -> list[date]:
        """The cutoff and the corresponding week in previous years, oldest first."""
        return self._cutoffs(
            weeks_apart=WEEKS_PER_YEAR * ceil(self.horizon / WEEKS_PER_YEAR)
        )

    def _cutoffs(self, weeks_apart: int) -> list[date]:
        offsets = reversed(range(self.backtests))
        return [
            self.cutoff - timedelta(weeks=offset * weeks_apart) for offset in offsets
        ]


DEFAULTS = Settings()
