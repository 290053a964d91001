"""Fixed-order models and simple benchmarks, fitted to the training weeks of every series."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.metrics import get_bound_column_names
from shelfcast.models import benchmarks, diagnostics, fixed_order
from shelfcast.models.forecasting import forecast
from shelfcast.operators.forecasts import (
    RAW_BOUNDS,
    add_prediction_intervals,
    with_forecast_date,
)
from shelfcast.operators.panels import fill_gaps, filter_series_started_by
from shelfcast.plans.run import EFFECT_COLUMNS, REGRESSORS, Run
from shelfcast.series import SERIES_KEYS, WEEKLY
from shelfcast.settings import DEFAULTS, Settings


def fit_ar1_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and store a holiday and payday regression with AR(1) errors for each series."""
    models = _fit_and_store_ar1_models(Run(spark, source, settings, target))
    return models.select(
        *SERIES_KEYS, "intercept", *EFFECT_COLUMNS, "phi", "sigma2", "last_residual"
    )


def forecast_stored_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit, store and reload AR(1) models, then forecast the holdout with prediction intervals."""
    run = Run(spark, source, settings, target)
    holdout_calendar = run.calendar(settings.holdout)
    forecasts = forecast(
        _fit_and_store_ar1_models(run), holdout_calendar, WEEKLY, settings.horizon
    )
    return add_prediction_intervals(forecasts, settings.level, RAW_BOUNDS).select(
        *SERIES_KEYS,
        "step",
        "forecast_timestamp",
        "forecast_value",
        "standard_error",
        *RAW_BOUNDS
    )


def residual_whiteness(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag series whose AR(1) residuals are still autocorrelated."""
    panel = Run(spark, source, settings).flagged_panel(settings.training)
    return diagnostics.residual_whiteness(panel, WEEKLY, REGRESSORS)


def fit_joint_ar1(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the regressor effects and AR(1) errors jointly instead of in two steps."""
    panel = Run(spark, source, settings).flagged_panel(settings.training)
    fits = fixed_order.fit_joint_ar1(panel, WEEKLY, REGRESSORS)
    return fits.select(*SERIES_KEYS, "intercept", *EFFECT_COLUMNS, "phi", "sse")


def fit_arima_011(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ARIMA(0, 1, 1), equivalent to exponential smoothing, and forecast one week ahead."""
    return fixed_order.fit_arima_011(
        Run(spark, source, settings).panel(settings.training), WEEKLY
    )


def fit_arma_errors(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ARMA(1, 1) to the residuals of each series' holiday and payday regression."""
    panel = Run(spark, source, settings).flagged_panel(settings.training)
    return fixed_order.fit_arma_errors(panel, WEEKLY, REGRESSORS)


def drift_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the holdout as a random walk with drift; intervals widen with the horizon."""
    panel = Run(spark, source, settings).panel(settings.training)
    models = fixed_order.fit_drift(panel, WEEKLY, settings.horizon)
    forecasts = with_forecast_date(forecast(models, None, WEEKLY, settings.horizon))
    value_columns = [
        "forecast_value",
        "standard_error",
        *get_bound_column_names(settings.level),
    ]
    with_intervals = add_prediction_intervals(forecasts, settings.level)
    return with_intervals.select(*SERIES_KEYS, "step", "forecast_date", *value_columns)


def intermittent_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast a weekly demand rate with Croston's method, for series too sparse for ARIMA."""
    totals = Run(spark, source, settings).totals(settings.training)
    return benchmarks.croston(totals, WEEKLY, settings.training)


def baseline_holdout(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the naive, trailing-year mean and seasonal naive benchmarks on the holdout."""
    weeks = settings.through_holdout
    totals = filter_series_started_by(
        Run(spark, source, settings).totals(weeks), WEEKLY, settings.cutoff
    )
    return benchmarks.score_benchmarks(
        fill_gaps(totals, WEEKLY, weeks), WEEKLY, settings.horizon
    )


def best_method_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the holdout with the benchmark that scored best on the last training weeks."""
    panel = Run(spark, source, settings).panel(settings.training)
    return benchmarks.forecast_with_best_benchmark(panel, WEEKLY, settings.horizon)


def _fit_and_store_ar1_models(run: Run) -> DataFrame:
    panel = run.flagged_panel(run.settings.training)
    models = fixed_order.fit_ar1(panel, WEEKLY, REGRESSORS, run.settings.horizon)
    return run.stored_models("ar1_models", models)
