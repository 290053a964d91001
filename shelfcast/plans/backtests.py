"""Rolling-origin backtests, which refit at several cutoffs to evaluate more than one quarter."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import mae, mape, z_score
from shelfcast.models.adjustments import interval_multipliers
from shelfcast.models.fixed_order import fit_ar1
from shelfcast.models.forecasting import forecast
from shelfcast.operators.demand import demand_pattern_classes
from shelfcast.operators.evaluation import with_zero_filled_actuals
from shelfcast.operators.panels import build_cutoff_panel
from shelfcast.plans.run import REGRESSORS, Run
from shelfcast.series import WEEKLY, SeriesSpec, Span
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import materialized


def rolling_origin_backtest(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit the AR(1) model at each cutoff and evaluate it on the following weeks."""
    run = Run(spark, source, settings)
    cutoffs = settings.backtest_cutoffs
    panel, spec = _build_cutoff_histories(run, cutoffs)
    models = fit_ar1(panel, spec, REGRESSORS, settings.horizon)
    with_actuals = _forecast_with_actuals(run, cutoffs, models, spec)
    actual = F.col("actual_sales")
    predicted = F.col("forecast_value")
    return with_actuals.groupBy(*spec.keys).agg(
        mae(actual, predicted).alias("mae"), mape(actual, predicted).alias("mape_pct")
    )


def backtest_auto_models(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit the automatic model at each cutoff and compare its MAPE with two naive baselines."""
    run = Run(spark, source, settings)
    cutoffs = settings.backtest_cutoffs
    panel, spec = _build_cutoff_histories(run, cutoffs)
    models = replace(run.auto_model, spec=spec).fit(panel, settings.horizon)
    arima_order_cols = ["p", "d", "q"]
    with_actuals = _forecast_with_actuals(
        run, cutoffs, models, spec, *arima_order_cols, "last_value", "mean_value"
    )
    actual = F.col("actual_sales")
    return with_actuals.groupBy(*spec.keys, *arima_order_cols).agg(
        F.count_if(actual > 0).cast("int").alias("positive_weeks"),
        mape(actual, F.col("forecast_value")).alias("mape_pct"),
        mape(actual, F.col("last_value")).alias("last_value_mape_pct"),
        mape(actual, F.col("mean_value")).alias("mean_mape_pct"),
    )


def calibrate_intervals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate prediction interval widths per demand class on the same weeks of earlier years.

    Errors are larger in peak seasons, so the preceding quarters would not be representative.

    Returns one row per class with its standard error multiplier and the holdout coverage of the
    normal and calibrated intervals. The multiplier and calibrated coverage are null if no
    multiplier can be estimated from the class's past errors.
    """
    run = Run(spark, source, settings)
    cutoffs = settings.yearly_cutoffs
    panel, spec = _build_cutoff_histories(run, cutoffs)
    models = replace(run.auto_model, spec=spec).fit(panel, settings.horizon)
    demand_classes = demand_pattern_classes(panel, spec).select(
        *spec.keys, "demand_class"
    )
    with_actuals = _forecast_with_actuals(run, cutoffs, models, spec)
    classified = materialized(with_actuals.join(demand_classes, list(spec.keys)))

    is_holdout = F.col("cutoff_week") == settings.cutoff
    multipliers = interval_multipliers(
        classified.filter(~is_holdout), ["demand_class"], settings.level
    )
    abs_error = F.abs(F.col("actual_sales") - F.col("forecast_value"))
    std_error = F.col("standard_error")
    width_factors = {
        "normal": F.lit(z_score(settings.level)),
        "calibrated": F.col("multiplier"),
    }
    coverage_exprs = (
        F.avg((abs_error <= factor * std_error).cast("double")).alias(
            f"{name}_coverage"
        )
        for name, factor in width_factors.items()
    )
    # Safe to broadcast: there is one multiplier for each of the five demand classes.
    holdout = classified.filter(is_holdout).join(
        F.broadcast(multipliers), "demand_class", "left"
    )
    by_class = holdout.fillna({"past_errors": 0}).groupBy(multipliers.columns)
    return by_class.agg(F.count("*").alias("forecasts"), *coverage_exprs)


def _build_cutoff_histories(
    run: Run, cutoffs: list[date]
) -> tuple[DataFrame, SeriesSpec]:
    weeks = run.settings.training
    panel, spec = build_cutoff_panel(run.totals(weeks), WEEKLY, weeks.first, cutoffs)
    return run.flagged(panel, weeks), spec


def _forecast_with_actuals(
    run: Run, cutoffs: list[date], models: DataFrame, spec: SeriesSpec, *keep: str
) -> DataFrame:
    settings = run.settings
    evaluation_span = Span(cutoffs[0], settings.holdout.last)
    forecasts = forecast(
        models, run.calendar(evaluation_span), spec, settings.horizon, keep=keep
    )
    return with_zero_filled_actuals(forecasts, run.totals(evaluation_span), WEEKLY)
