"""Jobs that publish, roll up and evaluate logged forecasts, regardless of what produced them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_to_date, get_week_start
from shelfcast.operators import evaluation, forecasts
from shelfcast.operators.panels import build_dense_panel
from shelfcast.plans.run import Run
from shelfcast.series import SERIES_KEYS, WEEKLY, Span
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs

LOG_KEY = (*SERIES_KEYS, "issued_at", "forecast_timestamp")


def prediction_intervals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each logged forecast with its date and prediction interval, rounded to cents."""
    forecast_log = Inputs(spark, source).forecast_log.distinct()
    return forecasts.format_forecast(
        forecast_log, settings.level, *LOG_KEY, "forecast_date"
    )


def forecast_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up current forecasts to store, category and total level, with standard errors."""
    current = forecasts.current_forecasts(Inputs(spark, source).forecast_log)
    return forecasts.forecast_rollup(current)


def forecast_revisions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute forecast revisions between consecutive runs for each series and date."""
    return forecasts.forecast_revisions(
        Inputs(spark, source).forecast_log, settings.level
    )


def align_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each logged forecast for a complete week to that week's actual sales."""
    aligned = _align_logged_forecasts(
        Run(spark, source, settings), settings.complete_weeks
    )
    error = (F.col("actual_sales") - F.col("forecast_value")).alias("forecast_error")
    return aligned.select(
        *LOG_KEY, WEEKLY.time, "actual_sales", "forecast_value", error
    )


def forecast_accuracy(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MAPE over the holdout weeks for each series and logged run."""
    aligned = _align_logged_forecasts(Run(spark, source, settings), settings.holdout)
    return evaluation.compute_forecast_accuracy(aligned, [*SERIES_KEYS, "issued_at"])


def interval_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute prediction interval coverage for each category and logged run."""
    aligned = _align_logged_forecasts(
        Run(spark, source, settings), settings.complete_weeks
    )
    return evaluation.compute_interval_coverage(
        aligned, ["category_name", "issued_at"], settings.level
    )


def accuracy_by_lead(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute forecast error and bias by lead time in weeks."""
    aligned = _align_logged_forecasts(
        Run(spark, source, settings), settings.complete_weeks
    )
    return evaluation.compute_accuracy_by_lead(aligned, WEEKLY.time)


def _align_logged_forecasts(run: Run, weeks: Span) -> DataFrame:
    """Join logged forecasts in ``weeks`` to actuals, for series with sales in the configured years.

    Actuals are built only for the log's date range, typically months out of years of history.
    """
    week_start = get_week_start(timestamp_to_date("forecast_timestamp"))
    forecast_log = run.inputs.forecast_log.filter(weeks.covers(week_start))
    first_week, last_week = forecast_log.agg(
        F.min(week_start), F.max(week_start)
    ).first()
    logged_weeks = Span(first_week, last_week) if first_week else weeks
    actuals = build_dense_panel(run.dated_lines(), WEEKLY, logged_weeks)
    return evaluation.align_forecast(actuals, forecast_log.distinct(), WEEKLY)
