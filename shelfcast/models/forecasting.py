"""Model table storage and forecasting, with no need for historical data or Python UDFs.

All per-series models share one schema, with one row per series:

- ``last_period``: the last period of the training data;
- ``beta``: a map from regressor name to coefficient;
- ``base_path``: the forecast for each future period with all regressors set to zero;
- ``se_path``: the standard error for each future period.

The length of the paths is the horizon, so the horizon is fixed at fit time.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.series import SeriesSpec
from shelfcast.sources.inputs import open_table
from shelfcast.sources.schemas import validate_and_select
from shelfcast.sources.tables import replace_table

MODEL_SCHEMA = {
    "last_period": "date",
    "beta": "map<string,double>",
    "base_path": "array<double>",
    "se_path": "array<double>",
}


def save_model(models: DataFrame, target: str) -> None:
    """Validate the model table's schema and overwrite ``target`` with it."""
    validate_and_select(models, MODEL_SCHEMA, "the models")
    replace_table(models, target)


def load_model(spark: SparkSession, target: str) -> DataFrame:
    """Load a saved model table and validate its schema."""
    models = open_table(spark, target)
    validate_and_select(models, MODEL_SCHEMA, target)
    return models


def beta_map(effects: Mapping[str, Column]) -> Column:
    """Build the ``beta`` map column from coefficients keyed by regressor name."""
    entries = (
        column for name, effect in effects.items() for column in (F.lit(name), effect)
    )
    return F.create_map(*entries).cast(MODEL_SCHEMA["beta"])


def path(horizon: int, step_fn: Callable[[Column], Column]) -> Column:
    """Build an array column by applying ``step_fn`` to steps 1 through ``horizon``."""
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), step_fn)


def get_contribution_column_name(regressor: str) -> str:
    """Return a regressor's contribution column name, e.g. ``holiday_part`` for ``has_holiday``."""
    return f"{regressor.removeprefix('has_').removeprefix('is_')}_part"


def forecast(
    models: DataFrame,
    future_df: DataFrame | None,
    spec: SeriesSpec,
    horizon: int,
    start: date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the forecast, standard error and regressor contributions per series and ``step``.

    ``future_df`` holds the time column and regressors, plus the series keys unless it applies to
    all series. It is joined by date and unmatched rows are ignored. The job fails if a period has
    missing or duplicate regressors, or is outside the fitted horizon. The forecast covers
    ``horizon`` periods from ``start``, which defaults to the period after each model's
    ``last_period``. ``keep`` lists model columns to pass through to the output.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one period")
    days_ahead = F.datediff(F.lit(start), "last_period") if start else F.lit(spec.step)
    first_step = (days_ahead / spec.step).cast("int")
    last_step = first_step + (horizon - 1)
    in_horizon = (
        (days_ahead % spec.step == 0)
        & (first_step >= 1)
        & (last_step <= F.size("base_path"))
    )
    horizon_error = F.raise_error(
        _format_series_error(
            spec, "the periods asked for lie outside the fitted horizon"
        )
    )
    steps = F.when(in_horizon, F.sequence(first_step, last_step)).otherwise(
        horizon_error
    )
    steps_df = models.withColumn("step", F.explode(steps)).withColumn(
        spec.time, F.date_add("last_period", F.col("step") * spec.step)
    )

    regressors = (
        [name for name in future_df.columns if name not in spec.grain]
        if future_df
        else []
    )
    # Add 0.0 to normalize the -0.0 produced by a negative coefficient times a zero regressor.
    contributions = {
        get_contribution_column_name(name): F.col("beta")[name] * F.col(name) + 0.0
        for name in regressors
    }
    value = sum(contributions.values(), F.element_at("base_path", F.col("step")))
    is_complete = value.isNotNull() & (F.size("beta") == len(regressors))
    if future_df:
        steps_df = _join_future_regressors(steps_df, future_df, regressors)
    error_message = _format_series_error(
        spec.split_by(spec.time), "regressors are missing or repeated"
    )
    return steps_df.filter(F.assert_true(is_complete, error_message).isNull()).select(
        *spec.keys,
        "step",
        F.col(spec.time).cast("timestamp_ntz").alias("forecast_timestamp"),
        value.alias("forecast_value"),
        F.element_at("se_path", F.col("step")).alias("standard_error"),
        *(contribution.alias(name) for name, contribution in contributions.items()),
        *keep,
    )


def _join_future_regressors(
    df: DataFrame, future_df: DataFrame, regressors: Sequence[str]
) -> DataFrame:
    """Left join the regressors; they are null unless exactly one ``future_df`` row matches."""
    join_keys = [name for name in future_df.columns if name not in regressors]
    agg_exprs = (
        F.when(F.count("*") == 1, F.max(name)).alias(name) for name in regressors
    )
    regressors_df = future_df.groupBy(*join_keys).agg(*agg_exprs)
    # Hint a sort-merge join: per-series flags compress so well that Spark would broadcast them.
    return df.join(
        regressors_df.hint("merge") if len(join_keys) > 1 else regressors_df,
        join_keys,
        "left",
    )


def _format_series_error(spec: SeriesSpec, message: str) -> Column:
    return F.concat(F.lit(f"{message}: "), F.concat_ws(", ", *spec.keys))
