"""The daily and weekly feature tables, composed from the other operators.

The panels are filled where their lines lie, so spread those by series first.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import get_week_start
from shelfcast.operators.calendars import (
    WEEK_FLAGS,
    clipped_week_calendar,
    day_calendar,
    with_calendar,
)
from shelfcast.operators.filters import filter_allowed_values
from shelfcast.operators.panels import (
    aggregate_daily,
    fill_between,
    fill_gaps,
    period_totals,
    spread_series,
    weekly_totals,
)
from shelfcast.series import DAILY, WEEKLY
from shelfcast.settings import Settings

DAILY_MEASURES = ("daily_sales", "daily_bottles", "daily_liters")


def build_daily_panel(
    cleaned: DataFrame, holidays: DataFrame, settings: Settings
) -> DataFrame:
    """Every series on every day with the calendar flags, from lines with one name per store."""
    totals = aggregate_daily(cleaned, labels=["store_name"]).select(
        DAILY.time, "store_number", "store_name", "category_name", *DAILY_MEASURES
    )
    filled = fill_gaps(totals, DAILY, settings.days, DAILY_MEASURES, spread=False)
    calendar = day_calendar(holidays, settings.days, settings.paydays)
    return with_calendar(filled, calendar, DAILY.time)


def roll_up_daily_panel(daily: DataFrame, ranged: bool = False) -> DataFrame:
    """The weekly table as a roll-up of the daily one.

    With ``ranged`` it comes in ranges of year and series, and can be stored by year without moving
    again. Only the weeks with sales are shuffled to get there: all series of the daily table have
    the same days and flags, so any one of them gives the empty weeks and the flags afterwards.
    """
    sales = {WEEKLY.value: DAILY.value}
    if not ranged:
        return weekly_totals(daily, DAILY.keys, sales, WEEK_FLAGS)

    days = _select_single_series(daily)
    day = F.col(DAILY.time)
    years = (
        days.groupBy(F.year(get_week_start(day))).agg(F.min(day), F.max(day)).collect()
    )
    # Each year is filled from its first week to its last, so those stay even without sales.
    ends = [end for _, first, last in years for end in (first, last)]
    sparse = daily.filter((F.col(DAILY.value) != 0) | day.isin(ends))
    sums = weekly_totals(sparse, DAILY.keys, sales, {}).drop("days_in_week")
    calendar = weekly_totals(days, (), {}, WEEK_FLAGS)
    return with_calendar(_fill_gaps_by_year(sums), calendar, WEEKLY.time)


def _select_single_series(daily: DataFrame) -> DataFrame:
    """The rows of any one series, by a filter that lets a scan skip the files of the others."""
    found = daily.select(*DAILY.keys).take(1)
    return filter_allowed_values(
        daily, {key: [row[key] for row in found] for key in DAILY.keys}
    )


def _fill_gaps_by_year(sums: DataFrame) -> DataFrame:
    """Weekly sums in ranges of year and series, with the gaps inside each year filled.

    Filling takes a sort of its own, so the weeks get as many tasks as the days, to keep each small.
    """
    keys = ("year", *WEEKLY.keys)
    dated = sums.withColumn("year", F.year(WEEKLY.time))
    spread = spread_series(dated, replace(DAILY, keys=keys), ranged=True)
    return fill_between(spread, replace(WEEKLY, keys=keys), spread=False).drop("year")


def build_weekly_panel(
    cleaned: DataFrame, holidays: DataFrame, settings: Settings
) -> DataFrame:
    """The same weekly table straight from the lines, which spares generating the empty days."""
    totals = period_totals(cleaned, WEEKLY, settings.days)
    filled = fill_gaps(totals, WEEKLY, settings.weeks, spread=False)
    calendar = clipped_week_calendar(holidays, settings.days, settings.paydays)
    return with_calendar(filled, calendar, WEEKLY.time)
