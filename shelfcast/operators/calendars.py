"""Calendar tables and binary regressors that are known in advance.

Flags are computed once per date on a calendar table. A calendar has only one row per period of a
span, so it is small enough to broadcast when joined to the panel.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import get_week_start
from shelfcast.operators.panels import build_series_grid, weekly_totals
from shelfcast.series import DAILY, WEEK, WEEKLY, Span
from shelfcast.settings import DEFAULTS

WeekRule = Literal["contains", "start"]

SUNDAY, SATURDAY = 1, 7

# Days of the month on which a week must start to be a payday week under the "start" rule.
PAYDAY_WEEK_STARTS = (1, 8, 15, 22)

WEEK_FLAGS = {"has_holiday": "is_holiday", "has_payday": "is_payday"}


def _build_date_spine(spark: SparkSession, span: Span, time: str) -> DataFrame:
    offsets = spark.range(0, len(span) * span.step, span.step, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(span.first), F.col("id").cast("int")).alias(time)
    )


def day_spine(spark: SparkSession, span: Span) -> DataFrame:
    """Build a date spine with one ``date`` row per day of the span."""
    return _build_date_spine(spark, span.days, DAILY.time)


def week_spine(spark: SparkSession, weeks: Span) -> DataFrame:
    """Build a date spine with one ``week_start`` row per week of the span."""
    return _build_date_spine(spark, weeks, WEEKLY.time)


def weekend_flag(rows: DataFrame, time: str) -> DataFrame:
    """Add ``is_weekend``."""
    return rows.withColumn(
        "is_weekend", F.dayofweek(time).isin(SATURDAY, SUNDAY).cast("int")
    )


def sunday_flag(rows: DataFrame, time: str) -> DataFrame:
    """Add ``is_sunday``."""
    return rows.withColumn("is_sunday", (F.dayofweek(time) == SUNDAY).cast("int"))


def holiday_flag(rows: DataFrame, time: str, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` for dates matching a ``holiday_date``. Duplicate holidays are ignored."""
    return _with_holiday_flag(rows, time, holidays, F.col("holiday_date"), "is_holiday")


def payday_flag(
    rows: DataFrame, time: str, days: Sequence[int] = DEFAULTS.paydays
) -> DataFrame:
    """Add ``is_payday``, set to 1 when the day of the month is in ``days``."""
    return rows.withColumn("is_payday", F.dayofmonth(time).isin(list(days)).cast("int"))


def calendar_parts(rows: DataFrame, time: str) -> DataFrame:
    """Add ``month`` and ``year``."""
    return rows.withColumns({"month": F.month(time), "year": F.year(time)})


def week_holiday_flag(
    rows: DataFrame, time: str, holidays: DataFrame, rule: WeekRule = "contains"
) -> DataFrame:
    """Add ``has_holiday`` for Monday-based weeks that contain or start on a holiday, per ``rule``."""
    match_date = {
        "contains": get_week_start("holiday_date"),
        "start": F.col("holiday_date"),
    }[rule]
    return _with_holiday_flag(rows, time, holidays, match_date, "has_holiday")


def week_payday_flag(
    rows: DataFrame,
    time: str,
    days: Sequence[int] = DEFAULTS.paydays,
    rule: WeekRule = "contains",
) -> DataFrame:
    """Add ``has_payday`` for weeks that contain or start on a day of the month in ``days``."""
    day_offsets = range({"contains": WEEK, "start": 1}[rule])
    days_of_month = F.array(
        *(F.dayofmonth(F.date_add(time, offset)) for offset in day_offsets)
    )
    paydays = F.array(*map(F.lit, days)).cast("array<int>")
    return rows.withColumn(
        "has_payday", F.arrays_overlap(days_of_month, paydays).cast("int")
    )


def _with_holiday_flag(
    rows: DataFrame, time: str, holidays: DataFrame, match_date: Column, flag_name: str
) -> DataFrame:
    holiday_dates = holidays.select(match_date.alias("_listed"))
    has_match = holiday_dates.filter(F.col("_listed") == F.col(time).outer()).exists()
    return rows.withColumn(flag_name, has_match.cast("int"))


def day_calendar(
    holidays: DataFrame, span: Span, paydays: Sequence[int] = DEFAULTS.paydays
) -> DataFrame:
    """Build a daily calendar with weekend, Sunday, holiday and payday flags, month and year."""
    return (
        day_spine(holidays.sparkSession, span)
        .transform(weekend_flag, DAILY.time)
        .transform(sunday_flag, DAILY.time)
        .transform(holiday_flag, DAILY.time, holidays)
        .transform(payday_flag, DAILY.time, paydays)
        .transform(calendar_parts, DAILY.time)
    )


def week_calendar(
    holidays: DataFrame,
    weeks: Span,
    paydays: Sequence[int] = DEFAULTS.paydays,
    rule: WeekRule = "contains",
) -> DataFrame:
    """Build a weekly calendar with holiday and payday flags."""
    return (
        week_spine(holidays.sparkSession, weeks)
        .transform(week_holiday_flag, WEEKLY.time, holidays, rule)
        .transform(week_payday_flag, WEEKLY.time, paydays, rule)
    )


def clipped_week_calendar(
    holidays: DataFrame, days: Span, paydays: Sequence[int] = DEFAULTS.paydays
) -> DataFrame:
    """Build a weekly calendar whose flags and ``days_in_week`` use only the dates in ``days``."""
    return weekly_totals(day_calendar(holidays, days, paydays), (), {}, WEEK_FLAGS)


def with_calendar(panel: DataFrame, calendar: DataFrame, time: str) -> DataFrame:
    """Broadcast join a calendar to a panel, dropping periods missing from the calendar."""
    return panel.join(F.broadcast(calendar), time)


def future_regressors(series: DataFrame, calendar: DataFrame, weeks: Span) -> DataFrame:
    """Return one row per series and future week, with the flags from a weekly calendar."""
    return with_calendar(
        build_series_grid(series, WEEKLY.time, weeks), calendar, WEEKLY.time
    )
