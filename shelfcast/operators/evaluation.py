"""Join forecasts to actuals and compute accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.dates import timestamp_to_date, periods_between, get_week_start
from shelfcast.functions.money import coalesce_zero, round_two_decimals
from shelfcast.operators.forecasts import add_prediction_intervals
from shelfcast.series import SeriesSpec


def _join_actuals(
    forecasts: DataFrame, actuals: DataFrame, spec: SeriesSpec, how: str
) -> DataFrame:
    dated_forecasts = forecasts.withColumn(
        spec.time, timestamp_to_date("forecast_timestamp")
    )
    actual_sales = actuals.select(*spec.grain, F.col(spec.value).alias("actual_sales"))
    return dated_forecasts.join(actual_sales, spec.grain, how)


def align_forecast(
    actuals: DataFrame, forecasts: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Add ``actual_sales`` from a gap-free panel, dropping forecasts with no matching row."""
    return _join_actuals(forecasts, actuals, spec, "inner")


def with_zero_filled_actuals(
    forecasts: DataFrame, totals: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Add ``actual_sales`` from sparse totals, treating missing periods as zero sales."""
    joined = _join_actuals(forecasts, totals, spec, "left")
    return joined.withColumn("actual_sales", coalesce_zero("actual_sales"))


def compute_forecast_accuracy(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAPE and mean sales per group. Zero actuals are excluded from the MAPE only."""
    actual = F.col("actual_sales")
    forecast = F.col("forecast_value")
    return aligned.groupBy(*keys).agg(
        round_two_decimals(metrics.mape(actual, forecast)).alias("mape_pct"),
        round_two_decimals(F.avg(actual)).alias("avg_actual_sales"),
        round_two_decimals(F.avg(forecast)).alias("avg_predicted_sales"),
        F.count("*").alias("weeks_evaluated"),
    )


def compute_interval_coverage(
    aligned: DataFrame, keys: Sequence[str], level: float = 0.9
) -> DataFrame:
    """Compute prediction interval coverage (bounds inclusive) and mean width per group."""
    actual = F.col("actual_sales")
    lower = F.col("lower")
    upper = F.col("upper")
    intervals = add_prediction_intervals(aligned, level, ("lower", "upper")).filter(
        lower.isNotNull()
    )
    return intervals.groupBy(*keys).agg(
        F.count("*").alias("forecasts"),
        F.count_if(actual < lower).alias("below_count"),
        F.count_if(actual > upper).alias("above_count"),
        F.avg(actual.between(lower, upper).cast("double")).alias("coverage"),
        F.avg(upper - lower).alias("mean_width"),
    )


def compute_accuracy_by_lead(aligned: DataFrame, time: str) -> DataFrame:
    """Compute error and bias by lead time in weeks, per category and overall (null category)."""
    actual = F.col("actual_sales")
    forecast = F.col("forecast_value")
    lead_weeks = (
        periods_between(get_week_start(timestamp_to_date("issued_at")), time) + 1
    )
    group_cols = ["category_name", "lead_weeks"]
    return (
        aligned.withColumn("lead_weeks", lead_weeks)
        .groupingSets([group_cols, ["lead_weeks"]], *group_cols)
        .agg(
            F.count("*").alias("forecasts"),
            metrics.mae(actual, forecast).alias("mae"),
            metrics.rmse(actual, forecast).alias("rmse"),
            F.avg(forecast - actual).alias("bias"),
            metrics.wape(actual, forecast).alias("wape_pct"),
        )
    )
