"""Fixed-order models. Each fit takes a gap-free panel and returns one row per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.kernels import minimise
from shelfcast.kernels.blocks import Kernel, series_udf
from shelfcast.models.forecasting import beta_map, path
from shelfcast.models.regression import effect_name, with_residuals
from shelfcast.operators.panels import pack_series, pack_values
from shelfcast.series import SeriesSpec


def ar1_innovations(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Fit AR(1) to the regression residuals, adding ``phi`` and each period's ``innovation``."""
    residual = F.col("residual")
    previous = F.col("_previous")
    lagged_df = with_residuals(panel, spec, regressors).withColumn(
        "_previous", F.lag(residual).over(spec.ordered)
    )
    slope = F.try_divide(
        F.sum(residual * previous).over(spec.whole),
        F.sum(previous * previous).over(spec.whole),
    )
    bound = F.lit(minimise.COEFFICIENT_BOUND)
    phi = F.greatest(F.least(F.coalesce(slope, F.lit(0.0)), bound), -bound)
    fitted_df = lagged_df.withColumn("phi", phi)
    return fitted_df.withColumn("innovation", residual - F.col("phi") * previous).drop(
        "_previous"
    )


def fit_ar1(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str], horizon: int
) -> DataFrame:
    """Fit a regression with AR(1) errors in two steps and return the model table."""
    effect_cols = {name: effect_name(name) for name in regressors}
    grouped = ar1_innovations(panel, spec, regressors).groupBy(*spec.keys)
    models = grouped.agg(
        *(
            F.max(column).alias(column)
            for column in ["intercept", *effect_cols.values(), "phi"]
        ),
        F.coalesce(F.avg(F.col("innovation") ** 2), F.lit(0.0)).alias("sigma2"),
        F.max_by("residual", spec.time).alias("last_residual"),
        F.max(spec.time).alias("last_period"),
    )
    phi = F.col("phi")
    stationary_variance = F.col("sigma2") / (1 - phi**2)
    intercept = F.col("intercept")
    last_residual = F.col("last_residual")
    return models.withColumns(
        {
            "beta": beta_map(
                {name: F.col(column) for name, column in effect_cols.items()}
            ),
            "base_path": path(horizon, lambda h: intercept + phi**h * last_residual),
            "se_path": path(
                horizon, lambda h: F.sqrt(stationary_variance * (1 - phi ** (2 * h)))
            ),
        }
    )


def fit_drift(panel: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Fit a random walk with drift and return the model table."""
    change = F.col(spec.value) - F.lag(spec.value).over(spec.ordered)
    grouped = panel.withColumn("change", change.cast("double")).groupBy(*spec.keys)
    models = grouped.agg(
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("drift"),
        F.coalesce(F.stddev_pop("change"), F.lit(0.0)).alias("sigma"),
        F.max_by(spec.value, spec.time).cast("double").alias("last_value"),
        F.max(spec.time).alias("last_period"),
    )
    return models.withColumns(
        {
            "beta": beta_map({}),
            "base_path": path(
                horizon, lambda h: F.col("last_value") + h * F.col("drift")
            ),
            "se_path": path(horizon, lambda h: F.col("sigma") * F.sqrt(h)),
        }
    )


def fit_arima_011(panel: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Fit ARIMA(0, 1, 1) and return ``theta``, ``sse`` and ``next_forecast``."""
    fit_udf = series_udf(
        minimise.fit_ima, "theta double, sse double, next_forecast double"
    )
    return (
        pack_values(panel, spec)
        .withColumn("fit", fit_udf("y"))
        .select(*spec.keys, "fit.*")
    )


def fit_arma_errors(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Fit ARMA(1, 1) to the regression residuals and return ``phi``, ``theta`` and ``sse``."""
    fit_udf = series_udf(minimise.fit_arma11, "phi double, theta double, sse double")
    residuals = pack_values(
        with_residuals(panel, spec, regressors), spec.of("residual")
    )
    return residuals.withColumn("fit", fit_udf("y")).select(*spec.keys, "fit.*")


def fit_joint_ar1(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Jointly fit the intercept, coefficients and AR(1) ``phi`` for the lowest one-step ``sse``."""
    return _fit_effects(panel, spec, regressors, minimise.fit_joint_ar1, "phi", "sse")


def fit_huber_regression(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Fit the intercept and coefficients with Huber ``loss``, linear beyond ``threshold``."""
    return _fit_effects(
        panel, spec, regressors, minimise.fit_huber, "threshold", "loss"
    )


def _fit_effects(
    panel: DataFrame,
    spec: SeriesSpec,
    regressors: Sequence[str],
    kernel: Kernel,
    *extra_fields: str,
) -> DataFrame:
    fields = [
        "intercept double",
        "effects array<double>",
        *(f"{name} double" for name in extra_fields),
    ]
    columns = {name: F.col(name).cast("double") for name in [spec.value, *regressors]}
    fit = series_udf(kernel, ", ".join(fields))(*columns)
    effects = (
        F.col("fit.effects")[i].alias(effect_name(x)) for i, x in enumerate(regressors)
    )
    fitted_df = pack_series(panel, spec, **columns).withColumn("fit", fit)
    return fitted_df.select(
        *spec.keys, "fit.intercept", *effects, *(f"fit.{name}" for name in extra_fields)
    )
