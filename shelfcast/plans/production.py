"""Production pipeline for the modelled series: train, score on the holdout, refit and publish.

Scoring models must exclude the holdout from training, while publishing models should include it.

By default a job starts from the source lines. With ``from_weekly=True`` it reads the target's
weekly table instead, and with ``retrain=False`` it loads the target's saved models. Reusing stored
tables is opt-in because they may be stale.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.money import total
from shelfcast.models.auto_arima import extract_coefficients
from shelfcast.models.forecasting import forecast, load_model
from shelfcast.models.regression import effect_name
from shelfcast.operators.calendars import WEEK_FLAGS, future_regressors
from shelfcast.operators.evaluation import (
    compute_forecast_accuracy,
    with_zero_filled_actuals,
)
from shelfcast.operators.filters import filter_allowed_values
from shelfcast.operators.forecasts import build_published_forecast
from shelfcast.operators.panels import period_totals
from shelfcast.plans.features import WEEKLY_STAGE, refresh_tables
from shelfcast.plans.run import Run
from shelfcast.series import SERIES_KEYS, WEEK, WEEKLY
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import read_table
from shelfcast.sources.schemas import REGRESSOR_PLANS
from shelfcast.sources.sizing import tune_partitions_for_stage

SCORING_MODELS = "scoring_models"
PUBLISHING_MODELS = "publishing_models"


def train_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    from_weekly: bool = False,
) -> DataFrame:
    """Fit and store an auto-ARIMA model for each modelled series, using the training weeks."""
    run = Run(spark, source, settings, target)
    effect_columns = (
        F.col("beta")[flag].alias(effect_name(flag)) for flag in WEEK_FLAGS
    )
    return _train_scoring_models(run, _get_weekly_panel(run, from_weekly)).select(
        *SERIES_KEYS,
        "status",
        "n_obs",
        "last_period",
        "p",
        "d",
        "q",
        *effect_columns,
        "sigma2"
    )


def model_coefficients(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    retrain: bool = True,
    from_weekly: bool = False,
) -> DataFrame:
    """Train the models and return their regressor, AR and MA coefficients, one row per term.

    With ``retrain=False``, load the models that ``train_models`` saved to the target.
    """
    run = Run(spark, source, settings, target)
    return extract_coefficients(
        _train_or_load_models(run, retrain, from_weekly), WEEKLY
    )


def holdout_accuracy(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    retrain: bool = True,
    from_weekly: bool = False,
) -> DataFrame:
    """Train the models and score them on the holdout weeks, ordered by ascending MAPE.

    With ``retrain=False``, load the models that ``train_models`` saved to the target.
    """
    run = Run(spark, source, settings, target)
    if from_weekly:
        actuals = _get_weekly_panel(run, stored=True)
    else:
        actuals = period_totals(run.cleaned_sums(settings.holdout), WEEKLY)
    return _score_models(run, _train_or_load_models(run, retrain, from_weekly), actuals)


def publish_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    retrain: bool = True,
    from_weekly: bool = False,
    regressors: str = "",
) -> DataFrame:
    """Refit on all complete weeks and overwrite the forecasts and intervals, rounded to cents.

    With ``retrain=False``, load the models that an earlier publish run saved to the target.
    ``regressors`` optionally names a table of flags per series and week that replaces the calendar.
    """
    run = Run(spark, source, settings, target)
    if retrain:
        models = _train_publishing_models(run, _get_weekly_panel(run, from_weekly))
    else:
        models = load_model(spark, (run.warehouse.root / PUBLISHING_MODELS).path)
    future_flags = (
        read_table(spark, regressors, REGRESSOR_PLANS) if regressors else None
    )
    return _publish(run, models, future_flags)


def forecast_end_to_end(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh all tables, score and publish; summarise the stored outputs in one row per series."""
    run = Run(spark, source, settings, target)
    _, daily_panel, weekly_panel = (result.rows for result in refresh_tables(run))
    weekly_panel = filter_allowed_values(
        weekly_panel, {"store_number": run.stores(modelled=True)}
    )
    scores = _score_models(run, _train_scoring_models(run, weekly_panel), weekly_panel)
    accuracy = run.warehouse.table("holdout_accuracy").replace(scores)
    published = _publish(run, _train_publishing_models(run, weekly_panel))

    keys = list(SERIES_KEYS)
    holdout_sales = F.when(settings.holdout.covers(WEEKLY.time), F.col(WEEKLY.value))
    daily_stats = daily_panel.groupBy(keys).agg(F.count("*").alias("daily_rows"))
    weekly_stats = weekly_panel.groupBy(keys).agg(
        F.count("*").alias("weekly_rows"),
        total(WEEKLY.value).alias("total_sales"),
        total(holdout_sales).alias("holdout_sales"),
    )
    forecast_stats = published.groupBy(keys).agg(
        F.count("*").alias("forecast_rows"),
        F.min("forecast_date").alias("first_forecast_date"),
        F.round(F.sum("predicted_sales"), 2).alias("predicted_total"),
    )
    return (
        daily_stats.join(weekly_stats, keys)
        .join(accuracy.select(*keys, "mape_pct"), keys)
        .join(forecast_stats, keys)
    )


def _get_weekly_panel(run: Run, stored: bool) -> DataFrame:
    if not stored:
        return run.weekly_features(modelled=True)
    return run.in_scope(
        tune_partitions_for_stage(WEEKLY_STAGE.stored_in(run).read()), modelled=True
    )


def _train_or_load_models(run: Run, retrain: bool, from_weekly: bool) -> DataFrame:
    if retrain:
        return _train_scoring_models(run, _get_weekly_panel(run, from_weekly))
    return load_model(run.spark, (run.warehouse.root / SCORING_MODELS).path)


def _train_scoring_models(run: Run, weekly_panel: DataFrame) -> DataFrame:
    train_panel = weekly_panel.filter(run.settings.training.covers(WEEKLY.time))
    return run.stored_models(
        SCORING_MODELS, run.auto_model.fit(train_panel, run.settings.horizon)
    )


def _score_models(run: Run, models: DataFrame, actuals: DataFrame) -> DataFrame:
    weeks = run.settings.holdout
    forecasts = forecast(models, run.calendar(weeks), WEEKLY, len(weeks))
    aligned = with_zero_filled_actuals(
        forecasts, actuals.filter(weeks.covers(WEEKLY.time)), WEEKLY
    )
    accuracy = compute_forecast_accuracy(aligned, SERIES_KEYS)
    return accuracy.orderBy(F.asc_nulls_last("mape_pct"), *SERIES_KEYS)


def _train_publishing_models(run: Run, weekly_panel: DataFrame) -> DataFrame:
    train_span = run.settings.complete_weeks
    # A partial week may fall between the last complete week and the first published one.
    horizon = (run.settings.published.last - train_span.last).days // WEEK
    models = run.auto_model.fit(
        weekly_panel.filter(train_span.covers(WEEKLY.time)), horizon
    )
    return run.stored_models(PUBLISHING_MODELS, models)


def _publish(
    run: Run, models: DataFrame, future_flags: DataFrame | None = None
) -> DataFrame:
    weeks = run.settings.published
    quarter = run.settings.coming_quarter
    if future_flags is None:
        future_flags = run.warehouse.table("future_regressors").replace(
            future_regressors(
                models.select(*SERIES_KEYS), run.calendar(quarter), quarter
            )
        )
    forecasts = forecast(models, future_flags, WEEKLY, len(weeks), start=weeks.first)
    published = build_published_forecast(forecasts, WEEKLY, run.settings.level)
    return run.warehouse.table("sales_forecast").replace(published)
