"""Daily forecasts for sparse series: a level multiplied by weekday, month and holiday factors.

Daily sales are too noisy for ARIMA, but their seasonality is stable. Weekday factors are estimated
per series because stores take deliveries on fixed days. The other factors are pooled by category.
"""

from datetime import date
from math import prod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.calendars import with_calendar
from shelfcast.operators.panels import fill_between, build_series_grid
from shelfcast.series import DAILY, Span
from shelfcast.sources.folders import materialized

DAY_FEATURES = ("weekday", "month", "is_holiday", "is_payday")

# Each factor's grouping columns and the prior weight, in orders, that shrinks it towards 1.
FACTORS = {
    "weekday_factor": ([*DAILY.keys, "weekday"], 0.5),
    "month_factor": (["category_name", "month"], 10.0),
    "event_factor": (["category_name", "is_holiday", "is_payday"], 10.0),
}

HALF_LIFE_DAYS = 60

# The recent level is weighted by how far its squared change exceeds this multiple of its variance.
NOISE_PENALTY = 2

# Round for reproducibility: further digits depend on Spark's floating-point summation order.
ROUNDING_DIGITS = 6


def forecast_days(
    totals: DataFrame, calendar: DataFrame, cutoff: date, forecast_span: Span
) -> DataFrame:
    """Fit on daily ``totals`` through ``cutoff`` and return a ``forecast_value`` for each day.

    ``calendar`` must be a daily calendar covering both the history and ``forecast_span``.
    """
    calendar = calendar.withColumn("weekday", F.dayofweek(DAILY.time))
    stats_df = materialized(_aggregate_by_day_type(totals, calendar, cutoff))
    # Materialize so Spark knows the category factors are small and avoids shuffling by category.
    factors = [materialized(_estimate_factor(stats_df, name)) for name in FACTORS]
    levels = _estimate_levels(_with_factor(stats_df, factors))
    grid_df = with_calendar(
        build_series_grid(levels, DAILY.time, forecast_span), calendar, DAILY.time
    )
    return _with_factor(grid_df, factors).select(
        *DAILY.keys,
        F.col(DAILY.time).cast("timestamp_ntz").alias("forecast_timestamp"),
        F.round(F.col("level") * F.col("factor"), ROUNDING_DIGITS).alias(
            "forecast_value"
        ),
    )


def _aggregate_by_day_type(
    totals: DataFrame, calendar: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate sufficient statistics by series and day type, from each series' first record."""
    y = F.col(DAILY.value).cast("double")
    history_df = totals.filter(F.col(DAILY.time) <= cutoff)
    recency = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), DAILY.time) / HALF_LIFE_DAYS)
    filled_df = fill_between(history_df, DAILY, last=cutoff)
    daily_df = with_calendar(
        filled_df, calendar.withColumn("recency", recency), DAILY.time
    )
    stats_df = daily_df.groupBy(*DAILY.keys, *DAY_FEATURES).agg(
        F.count("*").alias("days"),
        F.sum(y).alias("sales"),
        F.sum(y * y).alias("squares"),
        F.sum("recency").alias("recent_days"),
        F.sum(F.col("recency") * y).alias("recent_sales"),
        F.sum((F.col("recency") * y) ** 2).alias("recent_squares"),
    )
    # Normalize sales by typical order size so bulk buyers do not dominate their category.
    window = Window.partitionBy(*DAILY.keys)
    clipped_sales = F.greatest("sales", F.lit(0.0))
    orders_per_dollar = F.try_divide(
        F.sum(clipped_sales).over(window), F.sum("squares").over(window)
    )
    expected_sales = (
        F.sum(clipped_sales).over(window) * F.col("days") / F.sum("days").over(window)
    )
    return stats_df.withColumns(
        {
            "orders": clipped_sales * orders_per_dollar,
            "even_orders": expected_sales * orders_per_dollar,
        }
    )


def _estimate_factor(stats_df: DataFrame, name: str) -> DataFrame:
    group_cols, prior = FACTORS[name]
    ratio = (F.sum("orders") + prior) / (F.sum("even_orders") + prior)
    return stats_df.groupBy(*group_cols).agg(ratio.alias(name))


def _with_factor(df: DataFrame, factors: list[DataFrame]) -> DataFrame:
    for factor in factors:
        df = df.join(factor, factor.columns[:-1], "left")
    return df.withColumn(
        "factor", prod(F.coalesce(name, F.lit(1.0)) for name in FACTORS)
    )


def _estimate_levels(stats_df: DataFrame) -> DataFrame:
    """Shrink each series' recent level towards its long-run level, more so when it is noisy."""
    factor = F.col("factor")
    long_run_level = F.sum("sales") / F.sum(factor * F.col("days"))
    change = (
        F.sum("recent_sales") / F.sum(factor * F.col("recent_days")) - long_run_level
    )
    explained_ss = F.sum(factor * F.col("sales")) ** 2 / F.sum(
        factor * factor * F.col("days")
    )
    unexplained_ratio = 1 - F.try_divide(explained_ss, F.sum("squares"))
    # Variance of the recent level: the larger of the full-history and recency-weighted estimates.
    variance = F.greatest(
        F.sum("squares") / F.sum("days") / (2 * F.sum("recent_days")),
        F.sum("recent_squares") / F.sum("recent_days") ** 2,
    )
    weight = F.greatest(
        1 - F.try_divide(NOISE_PENALTY * unexplained_ratio * variance, change * change),
        F.lit(0.0),
    )
    return stats_df.groupBy(*DAILY.keys).agg(
        (long_run_level + weight * change).alias("level")
    )
