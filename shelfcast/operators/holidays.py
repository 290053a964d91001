"""Regional public holidays, as tables of ``holiday_name`` and ``holiday_date``."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import get_week_start

# Capped because holidays are serialized with every fitting task; enough for centuries of dates.
MAX_HOLIDAY_DATES = 20_000


class HolidayRule(NamedTuple):
    """A holiday on a fixed date, or the first ``weekday`` on or after it, from year ``since``."""

    month: int
    day: int
    weekday: str | None = None
    since: int = 1

    def date_in(self, year: Column) -> Column:
        base_date = F.when(
            year >= self.since, F.make_date(year, F.lit(self.month), F.lit(self.day))
        )
        return (
            F.next_day(F.date_sub(base_date, 1), self.weekday)
            if self.weekday
            else base_date
        )


# US federal holidays, on their actual dates rather than their observed dates.
HOLIDAY_RULES = {
    "US": {
        "new_year": HolidayRule(1, 1),
        "martin_luther_king_day": HolidayRule(1, 15, "Monday"),
        "presidents_day": HolidayRule(2, 15, "Monday"),
        "memorial_day": HolidayRule(5, 25, "Monday"),
        "juneteenth": HolidayRule(6, 19, since=2021),
        "independence_day": HolidayRule(7, 4),
        "labor_day": HolidayRule(9, 1, "Monday"),
        "columbus_day": HolidayRule(10, 8, "Monday"),
        "veterans_day": HolidayRule(11, 11),
        "thanksgiving": HolidayRule(11, 22, "Thursday"),
        "christmas": HolidayRule(12, 25),
    }
}


def generate_holidays(spark: SparkSession, region: str, years: range) -> DataFrame:
    """Generate a region's holidays from ``HOLIDAY_RULES``, for users without a holiday table."""
    if region not in HOLIDAY_RULES:
        raise ValueError(
            f"no built-in holidays for {region!r}; list them in region_holidays"
        )
    year = F.col("id").cast("int")
    holidays = [
        F.struct(
            F.lit(name).alias("holiday_name"), rule.date_in(year).alias("holiday_date")
        )
        for name, rule in HOLIDAY_RULES[region].items()
    ]
    years_df = spark.range(years.start, years.stop, numPartitions=1)
    return years_df.select(F.inline(F.array(*holidays))).dropna()


def filter_by_region(region_holidays: DataFrame, region: str) -> DataFrame:
    """Select one region's holidays from a multi-region table."""
    filtered = region_holidays.filter(F.col("holiday_region") == region)
    return filtered.select("holiday_name", "holiday_date")


def collect_dates_by_name(holidays: DataFrame) -> dict[str, list[date]]:
    """Collect each holiday's dates to the driver, sorted by name, for use as model terms.

    Raises ``ValueError`` if there are more than ``MAX_HOLIDAY_DATES`` distinct rows.
    """
    rows = holidays.distinct().take(MAX_HOLIDAY_DATES + 1)
    if len(rows) > MAX_HOLIDAY_DATES:
        raise ValueError(f"a region may list at most {MAX_HOLIDAY_DATES} holiday dates")
    dates_by_name: dict[str, list[date]] = {}
    for name, holiday_date in sorted(rows):
        dates_by_name.setdefault(name, []).append(holiday_date)
    return dates_by_name


def add_regional_holidays(
    panel: DataFrame, time_col: str, holidays: DataFrame
) -> DataFrame:
    """Add ``holidays`` to a weekly panel: the sorted names of the holidays in each week."""
    names = F.sort_array(F.collect_set("holiday_name"))
    weekly_holidays = holidays.groupBy(
        get_week_start("holiday_date").alias(time_col)
    ).agg(names.alias("holidays"))
    joined = panel.join(weekly_holidays, time_col, "left")
    return joined.withColumn(
        "holidays", F.coalesce("holidays", F.array().cast("array<string>"))
    )
