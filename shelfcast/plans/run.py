"""Shared job context: input tables, the output warehouse and commonly used panels."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.auto_arima import AutoArima
from shelfcast.models.forecasting import load_model, save_model
from shelfcast.operators import calendars, filters, holidays
from shelfcast.operators.features import build_weekly_panel
from shelfcast.operators.panels import (
    preaggregate_sales,
    fill_gaps,
    period_totals,
    spread_series,
)
from shelfcast.series import DAILY, SERIES_KEYS, WEEKLY, Span
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.warehouse import Warehouse

# Payday is listed first so that, if the two are collinear, the holiday regressor gets no effect.
REGRESSORS = ("has_payday", "has_holiday")
EFFECT_COLUMNS = ("holiday_effect", "payday_effect")

# Maximum size of a broadcast lookup table, and per-row overhead on top of string data, in bytes.
BROADCAST_BYTES, ROW_OVERHEAD = 64 << 20, 128


class Run:
    """Context for a single job run over ``source``. Inputs and outputs are initialized lazily."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: Settings = DEFAULTS,
        target: str | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = Inputs(spark, source)
        self.settings = settings
        self.target = target

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at the target path, or in a scratch directory if no target is set."""
        root = (
            Folder(self.spark, self.target)
            if self.target
            else Folder.scratch(self.spark)
        )
        return Warehouse(
            root, self.settings.partition_grain, self.settings.update_grain
        )

    @cached_property
    def public_holidays(self) -> DataFrame:
        """Holiday names and dates for the configured region."""
        settings = self.settings
        if settings.builtin_holidays:
            years = range(
                settings.first_year, settings.coming_quarter.days.last.year + 1
            )
            return holidays.generate_holidays(
                self.spark, settings.holiday_region, years
            )
        return holidays.filter_by_region(
            self.inputs.region_holidays, settings.holiday_region
        )

    @cached_property
    def auto_model(self) -> AutoArima:
        """The weekly auto-ARIMA model, with both regressors and regional holidays."""
        holiday_dates = holidays.collect_dates_by_name(self.public_holidays)
        return AutoArima(
            WEEKLY, REGRESSORS, holiday_dates, self.settings.holiday_window
        )

    def dated_lines(self) -> DataFrame:
        """Return the sale lines within the configured years."""
        return self.inputs.sales.filter(self.settings.days.covers("date"))

    def series_lines(self) -> DataFrame:
        """Return the sale lines within the configured years with a non-null store and category."""
        return filters.filter_not_null(self.dated_lines(), *SERIES_KEYS)

    def stores(self, modelled: bool = False) -> DataFrame:
        """Return the roster of stores to stage, optionally limited to modelled stores."""
        roster = _apply_optional_filter(
            self.inputs.store_roster, "store_number", self.settings.stores
        )
        return roster.filter("is_modelled") if modelled else roster

    def categories(self) -> DataFrame:
        """Return the categories to stage."""
        return _apply_optional_filter(
            self.inputs.category_scope, "category_name", self.settings.categories
        )

    def in_scope(self, df: DataFrame, modelled: bool = False) -> DataFrame:
        """Filter rows to the in-scope categories and stores."""
        allowlists = {
            "category_name": self.categories(),
            "store_number": self.stores(modelled),
        }
        return filters.filter_allowed_values(df, allowlists)

    def cleaned(self, df: DataFrame) -> DataFrame:
        """Drop rows that match a store name exclusion."""
        return filters.exclude_rows(df, self.inputs.name_exclusions)

    def cleaned_sums(self, span: Span, modelled: bool = False) -> DataFrame:
        """Pre-aggregate source sales in a span by period, then apply exclusions and scope."""
        aggregated = preaggregate_sales(
            self.dated_lines().filter(span.covers("date")), span.step
        )
        return self.in_scope(self.cleaned(aggregated), modelled)

    def cleaned_days(self) -> DataFrame:
        """Sum daily sales per series after name exclusions, in one shuffle if they broadcast."""
        lines = self.dated_lines()
        exclusions = self.inputs.name_exclusions
        row_bytes = (
            F.octet_length(F.concat("store_number", "store_name")) + ROW_OVERHEAD
        )
        if (exclusions.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
            return period_totals(
                filters.exclude_rows(lines, F.broadcast(exclusions)), DAILY
            )
        return period_totals(self.cleaned(preaggregate_sales(lines, DAILY.step)), DAILY)

    def weekly_features(
        self, modelled: bool = False, ranged: bool = False
    ) -> DataFrame:
        """Build the weekly feature table directly from the source."""
        sales = spread_series(
            self.cleaned_sums(self.settings.weeks, modelled), WEEKLY, ranged
        )
        return build_weekly_panel(sales, self.inputs.holiday_dates, self.settings)

    def calendar(self, weeks: Span) -> DataFrame:
        """Build a weekly calendar for a span, with holiday and payday flags."""
        return calendars.week_calendar(
            self.inputs.holiday_dates, weeks, self.settings.paydays
        )

    def flagged(self, panel: DataFrame, weeks: Span) -> DataFrame:
        """Add the holiday and payday regressors to a weekly panel."""
        return calendars.with_calendar(panel, self.calendar(weeks), WEEKLY.time)

    def totals(self, weeks: Span) -> DataFrame:
        """Sum weekly sales for every source series within a span, without filling gaps."""
        return period_totals(self.inputs.sales, WEEKLY, weeks)

    def panel(self, weeks: Span) -> DataFrame:
        """Return gap-filled weekly sales for every series with sale lines in a span."""
        return fill_gaps(self.totals(weeks), WEEKLY, weeks)

    def flagged_panel(self, weeks: Span) -> DataFrame:
        """Return gap-filled weekly sales with the holiday and payday regressors."""
        return self.flagged(self.panel(weeks), weeks)

    def stored_models(self, name: str, models: DataFrame) -> DataFrame:
        """Save models under ``name`` and reload them, so downstream steps need no history."""
        location = (self.warehouse.root / name).path
        save_model(models, location)
        return load_model(self.spark, location)


def _apply_optional_filter(
    df: DataFrame, column: str, allowed: Collection[str]
) -> DataFrame:
    return filters.filter_allowed_values(df, {column: allowed}) if allowed else df
