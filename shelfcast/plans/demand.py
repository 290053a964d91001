"""Demand pattern reports, used to choose the time grain and model type."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand
from shelfcast.operators.calendars import day_calendar
from shelfcast.operators.filters import apply_canonical_names, filter_not_null
from shelfcast.operators.rankings import sort_report
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, SERIES_KEYS, WEEKLY
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs

DAY_FLAGS = ("is_weekend", "is_sunday", "is_holiday", "is_payday")


def sparsity_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the date range, revenue and zero-sales days of each series in the daily table."""
    run = Run(spark, source, settings)
    audit = run.in_scope(
        demand.sparsity_audit(run.cleaned_days(), DAILY, settings.days)
    )
    with_names = apply_canonical_names(audit, run.inputs.store_roster)
    return sort_report(
        with_names.select("store_number", "store_name", *audit.columns[1:]),
        *SERIES_KEYS
    )


def check_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Measure how far each series' raw dates deviate from a regular weekly frequency."""
    valid_sales = filter_not_null(Inputs(spark, source).sales, "date", *SERIES_KEYS)
    return demand.check_frequency(valid_sales, SERIES_KEYS, "date")


def grain_sparsity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' share of periods without sales at daily, weekly and monthly grain."""
    return demand.grain_sparsity(Inputs(spark, source).sales, settings.days)


def demand_pattern_classes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy over the training weeks."""
    totals = Run(spark, source, settings).totals(settings.training)
    return demand.demand_pattern_classes(totals, WEEKLY)


def bulk_order_stores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stores dominated by a few large orders, which the roster should not mark as modelled."""
    return demand.bulk_order_stores(Run(spark, source, settings).dated_lines())


def zero_sales_runs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List runs of eight or more training weeks without sales: openings, pauses and closures."""
    totals = Run(spark, source, settings).totals(settings.training)
    return demand.zero_sales_runs(totals, WEEKLY, settings.training)


def calendar_lift(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' sales on weekends, Sundays, holidays and paydays with other days."""
    run = Run(spark, source, settings)
    calendar = day_calendar(run.inputs.holiday_dates, settings.days, settings.paydays)
    return demand.calendar_lift(run.series_lines(), calendar, DAY_FLAGS)
