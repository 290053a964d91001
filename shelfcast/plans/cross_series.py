"""Forecasting jobs that combine multiple series or models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.money import total
from shelfcast.models import clustering
from shelfcast.models.adjustments import reconcile
from shelfcast.models.benchmarks import croston_tsb
from shelfcast.models.daily import forecast_days
from shelfcast.models.forecasting import forecast
from shelfcast.models.pooled import PooledModel
from shelfcast.operators.calendars import day_calendar
from shelfcast.operators.demand import (
    demand_pattern_classes,
    filter_seasonally_active_series,
)
from shelfcast.operators.evaluation import with_zero_filled_actuals
from shelfcast.operators.forecasts import FORECAST_KEY, with_forecast_date
from shelfcast.operators.panels import (
    fill_gaps,
    filter_series_started_by,
    period_totals,
    build_series_grid,
)
from shelfcast.plans.run import REGRESSORS, Run
from shelfcast.series import DAILY, WEEKLY
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import materialized


def daily_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast every day of the holdout from weekday, month, holiday and payday patterns."""
    inputs = Run(spark, source, settings).inputs
    train_days = settings.days.through(settings.training.days.last)
    holdout_days = settings.holdout.days
    calendar = day_calendar(inputs.holiday_dates, settings.days, settings.paydays)
    totals = period_totals(inputs.sales, DAILY, train_days)
    forecasts = with_forecast_date(
        forecast_days(totals, calendar, train_days.last, holdout_days)
    )
    with_actuals = with_zero_filled_actuals(
        forecasts, period_totals(inputs.sales, DAILY, holdout_days), DAILY
    )
    return with_actuals.select(*FORECAST_KEY, "actual_sales", "forecast_value")


def pooled_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save one model for all series, then reload it to forecast the holdout."""
    run = Run(spark, source, settings, target)
    weeks = settings.through_holdout
    totals = filter_series_started_by(
        materialized(run.totals(weeks)), WEEKLY, settings.cutoff
    )
    panel = run.flagged(fill_gaps(totals, WEEKLY, weeks), weeks)
    model_dir = run.warehouse.root / "pooled_model"
    PooledModel.train(panel, REGRESSORS, settings.holdout).save(model_dir)
    return PooledModel.load(model_dir).forecast(panel, REGRESSORS, settings.holdout)


def forecast_by_demand_class(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the holdout with ARIMA for series that sell most weeks, and Croston-TSB otherwise.

    Series are classified before fitting, so sparse series skip the model search. Series that are
    sparse only in the off-season also use ARIMA, since a constant rate would miss the seasonality.
    """
    run = Run(spark, source, settings)
    weeks, keys = settings.training, list(WEEKLY.keys)
    totals = materialized(run.totals(weeks))
    demand_classes = materialized(
        demand_pattern_classes(totals, WEEKLY).select(*keys, "demand_class")
    )
    arima_series = demand_classes.filter(
        F.col("demand_class").isin("smooth", "erratic")
    ).select(keys)
    arima_series = arima_series.union(
        filter_seasonally_active_series(totals, WEEKLY, weeks)
    )

    panel = run.flagged(
        fill_gaps(totals.join(arima_series, keys, "left_semi"), WEEKLY, weeks), weeks
    )
    models = run.auto_model.fit(panel, settings.horizon)
    arima_forecasts = forecast(
        models, run.calendar(settings.holdout), WEEKLY, settings.horizon
    )
    rates = croston_tsb(totals.join(arima_series, keys, "left_anti"), WEEKLY, weeks)
    tsb_forecasts = build_series_grid(
        rates, "forecast_timestamp", settings.holdout
    ).withColumnRenamed("weekly_rate", "forecast_value")

    columns = [*keys, "forecast_timestamp", "forecast_value"]
    forecasts = arima_forecasts.select(
        *columns, F.lit("arima").alias("method_name")
    ).unionByName(tsb_forecasts.select(*columns, F.lit("tsb").alias("method_name")))
    with_actuals = with_zero_filled_actuals(
        with_forecast_date(forecasts), run.totals(settings.holdout), WEEKLY
    )
    return with_actuals.join(demand_classes, keys).select(
        *FORECAST_KEY, "demand_class", "method_name", "actual_sales", "forecast_value"
    )


def reconcile_store_forecasts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each store's total and its series, and reconcile so the series sum to the total."""
    run = Run(spark, source, settings)
    weeks = settings.training
    store_grain = [WEEKLY.time, "store_number"]
    # Add each store's total to the panel as an extra series with a null category.
    grouped = run.totals(weeks).groupingSets([WEEKLY.grain, store_grain], *WEEKLY.grain)
    panel = fill_gaps(
        grouped.agg(total(WEEKLY.value).alias(WEEKLY.value)), WEEKLY, weeks
    )
    models = run.auto_model.fit(run.flagged(panel, weeks), settings.horizon)
    forecasts = materialized(
        forecast(models, run.calendar(settings.holdout), WEEKLY, settings.horizon)
    )
    is_total = F.isnull("category_name")
    reconciled = reconcile(
        forecasts.filter(~is_total), forecasts.filter(is_total), ["store_number"]
    )
    return with_forecast_date(reconciled).select(
        *FORECAST_KEY,
        "forecast_value",
        "reconciled_value",
        F.col("whole_value").alias("store_forecast"),
        F.col("reconciled_whole").alias("reconciled_store_forecast"),
    )


def cluster_seasonal_profiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the series with sales in every month into four clusters by seasonal profile."""
    profiles = clustering.seasonal_profiles(Run(spark, source, settings).dated_lines())
    return clustering.cluster_profiles(profiles)
