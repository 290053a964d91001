"""Forecast post-processing: prediction intervals, revisions, rollups and regressor validation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_to_date
from shelfcast.functions.metrics import get_bound_column_names, z_score
from shelfcast.functions.money import round_two_decimals
from shelfcast.operators.corrections import get_latest_rows
from shelfcast.series import SERIES_KEYS, WEEKLY, SeriesSpec, Span

RAW_BOUNDS = ("prediction_interval_lower_bound", "prediction_interval_upper_bound")
FORECAST_KEY = ("forecast_date", *SERIES_KEYS)


def add_prediction_intervals(
    forecasts: DataFrame, level: float = 0.9, bound_cols: tuple[str, str] | None = None
) -> DataFrame:
    """Add normal prediction interval bounds, named after ``level`` unless ``bound_cols`` is given.

    Bounds are not clipped at zero, and are null where ``standard_error`` is null or negative.
    """
    lower_col, upper_col = bound_cols or get_bound_column_names(level)
    value = F.col("forecast_value")
    std_error = F.col("standard_error")
    margin = F.when(std_error >= 0, z_score(level) * std_error)
    return forecasts.withColumns({lower_col: value - margin, upper_col: value + margin})


def with_forecast_date(forecasts: DataFrame) -> DataFrame:
    """Add ``forecast_date``, the date part of ``forecast_timestamp``."""
    return forecasts.withColumn(
        "forecast_date", timestamp_to_date("forecast_timestamp")
    )


def format_forecast(forecasts: DataFrame, level: float, *columns: str) -> DataFrame:
    """Select ``columns``, followed by ``predicted_sales`` and its bounds rounded to cents."""
    with_intervals = add_prediction_intervals(with_forecast_date(forecasts), level)
    return with_intervals.select(
        *columns,
        round_two_decimals("forecast_value").alias("predicted_sales"),
        *(
            round_two_decimals(bound).alias(bound)
            for bound in get_bound_column_names(level)
        ),
    )


def build_published_forecast(
    forecasts: DataFrame,
    spec: SeriesSpec,
    level: float,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Build the published forecast table, sorted by series and date, with the run timestamp."""
    run_timestamp = (
        F.current_timestamp() if generated_at is None else F.lit(generated_at)
    )
    formatted = format_forecast(forecasts, level, "forecast_date", *spec.keys)
    return formatted.withColumn("generated_at", run_timestamp).orderBy(
        *spec.keys, "forecast_date"
    )


def current_forecasts(log: DataFrame) -> DataFrame:
    """Return the most recently issued forecast for each series and ``forecast_date``."""
    return get_latest_rows(
        with_forecast_date(log), FORECAST_KEY, ["issued_at", "forecast_timestamp"]
    )


def forecast_rollup(forecasts: DataFrame) -> DataFrame:
    """Aggregate forecasts to store, category and total level, assuming independent series."""
    std_error = F.col("standard_error")
    rollup_level = (
        F.when(F.grouping("store_number") == 0, "store")
        .when(F.grouping("category_name") == 0, "category")
        .otherwise("total")
    )
    grouping_sets = [["forecast_date", key] for key in SERIES_KEYS] + [
        ["forecast_date"]
    ]
    aggregated = forecasts.groupingSets(grouping_sets, *FORECAST_KEY).agg(
        rollup_level.alias("rollup_level"),
        F.count("*").alias("series_count"),
        F.sum("forecast_value").alias("forecast_value"),
        F.sqrt(F.sum(std_error * std_error)).alias("standard_error"),
        F.count_if(std_error.isNull()).alias("missing_errors"),
    )
    return aggregated.select(
        "forecast_date",
        "rollup_level",
        *SERIES_KEYS,
        "series_count",
        "forecast_value",
        "standard_error",
        "missing_errors",
    )


def forecast_revisions(log: DataFrame, level: float = 0.9) -> DataFrame:
    """Compare each forecast with the previous run's, flagging values outside its interval."""
    dated_log = with_forecast_date(log)
    deduplicated = get_latest_rows(
        dated_log, [*FORECAST_KEY, "issued_at"], ["forecast_timestamp"]
    )
    run_window = Window.partitionBy(*FORECAST_KEY).orderBy("issued_at")
    previous = F.lag(F.struct("issued_at", "forecast_value", "standard_error")).over(
        run_window
    )
    revised = deduplicated.withColumn("previous", previous).filter(
        F.col("previous").isNotNull()
    )
    revision = F.col("forecast_value") - F.col("previous.forecast_value")
    return revised.select(
        *FORECAST_KEY,
        "issued_at",
        "forecast_value",
        F.col("previous.issued_at").alias("previous_issued_at"),
        F.col("previous.forecast_value").alias("previous_value"),
        revision.alias("revision"),
        (F.abs(revision) > z_score(level) * F.col("previous.standard_error")).alias(
            "is_large"
        ),
    )


def check_regressor_plans(
    plans: DataFrame, series: DataFrame, horizon: Span
) -> DataFrame:
    """Report whether each series has exactly one valid row of planned regressors per horizon week.

    ``series`` lists the series with history. Planned series without history are also reported.
    """
    week = F.col(WEEKLY.time)
    has_valid_flags = F.col("has_holiday").isin(0, 1) & F.col("has_payday").isin(0, 1)
    weekly_counts = plans.groupBy(
        *SERIES_KEYS, F.when(week.isin(list(horizon)), week).alias("week")
    ).agg(F.count("*").alias("rows"), F.count_if(has_valid_flags).alias("usable_rows"))
    known_series = series.select(*SERIES_KEYS, F.lit(True).alias("known"))
    in_horizon = F.col("week").isNotNull()

    def count_weeks(condition: Column) -> Column:
        return F.count_if(in_horizon & condition).cast("int")

    report = (
        weekly_counts.unionByName(known_series, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.count("known") > 0).alias("has_history"),
            (len(horizon) - count_weeks(F.col("rows") > 0)).alias("missing_weeks"),
            count_weeks(F.col("rows") > 1).alias("repeated_weeks"),
            count_weeks((F.col("rows") == 1) & (F.col("usable_rows") == 0)).alias(
                "invalid_weeks"
            ),
            F.coalesce(F.sum(F.when(~in_horizon, F.col("rows"))), F.lit(0)).alias(
                "ignored_rows"
            ),
        )
    )
    violation_count = (
        F.col("missing_weeks") + F.col("repeated_weeks") + F.col("invalid_weeks")
    )
    return report.withColumn("is_ready", F.col("has_history") & (violation_count == 0))
