"""Per-series ordinary least squares (OLS), implemented with aggregates and column expressions."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.panels import alias_columns
from shelfcast.series import SeriesSpec, Span

# A regressor is collinear if earlier ones leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-9

# Residuals within this fraction of a series' maximum absolute value are floating-point error.
RESIDUAL_TOLERANCE = 1e-12


def effect_name(regressor: str) -> str:
    """Return a regressor's coefficient column name, e.g. ``has_holiday`` -> ``holiday_effect``."""
    return f"{regressor.removeprefix('has_').removeprefix('is_')}_effect"


def _moments(spec: SeriesSpec, regressors: Sequence[str]) -> dict[str, Column]:
    """Build mean and covariance aggregates over rows with a non-null target (the last index)."""
    y = f"double(`{spec.value}`)"
    terms = [*(f"nvl2({y}, double(`{name}`), NULL)" for name in regressors), y]
    moments = {"_low": f"min({y})", "_high": f"max({y})"}
    for i, term in enumerate(terms):
        moments[f"_mean{i}"] = f"avg({term})"
        for j in range(i, len(terms)):
            moments[f"_cov{i}_{j}"] = f"covar_pop({term}, {terms[j]})"
    return {name: F.expr(moment) for name, moment in moments.items()}


def _solve(moments: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Add coefficients and ``intercept`` by Gauss-Jordan elimination, one projection per pivot."""
    k = len(regressors)
    matrix = {
        (i, j): f"_cov{min(i, j)}_{max(i, j)}" for i in range(k) for j in range(k + 1)
    }
    for step in range(k):
        pivot, reduced = matrix[step, step], {}
        for j in range(step + 1, k + 1):
            ratio = f"if({pivot} > {COLLINEARITY_TOLERANCE} * _cov{step}_{step}, {matrix[step, j]} / {pivot}, 0)"
            for i in range(k):
                reduced[i, j] = (
                    ratio
                    if i == step
                    else f"{matrix[i, j]} - {matrix[i, step]} * {ratio}"
                )
        matrix = {(i, j): f"_step{step}_{i}_{j}" for i, j in reduced}
        moments = moments.selectExpr(
            "*", *(f"{reduced[cell]} AS {matrix[cell]}" for cell in reduced)
        )

    mean = f"if(_low = _high, _low, _mean{k})"
    intercept = " - ".join([mean, *(f"{matrix[i, k]} * _mean{i}" for i in range(k))])
    effects = (
        f"{matrix[i, k]} AS `{effect_name(name)}`" for i, name in enumerate(regressors)
    )
    return moments.selectExpr("*", f"{intercept} AS intercept", *effects)


def fit_regressor_effects(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Fit OLS and return one row per series with ``intercept``, coefficients and ``r_squared``.

    Intended for a small number of regressors. A regressor that is constant or collinear with
    earlier ones gets a coefficient of 0.
    """
    k = len(regressors)
    solved = _solve(
        panel.groupBy(*spec.keys).agg(*alias_columns(_moments(spec, regressors))),
        regressors,
    )
    effects = [effect_name(name) for name in regressors]
    explained_variance = sum(
        F.col(effect) * F.col(f"_cov{i}_{k}") for i, effect in enumerate(effects)
    )
    r_squared = F.try_divide(F.lit(explained_variance), f"_cov{k}_{k}")
    return solved.select(
        *spec.keys, "intercept", *effects, r_squared.alias("r_squared")
    )


def with_effects(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Add the series' ``intercept``, coefficients and ``largest`` absolute value to each row."""
    series_window = spec.whole
    moments = {
        name: moment.over(series_window)
        for name, moment in _moments(spec, regressors).items()
    }
    max_abs_value = F.expr("greatest(abs(_low), abs(_high)) AS largest")
    solved = _solve(panel.withColumns(moments), regressors)
    return solved.select(
        *panel.columns, "intercept", *map(effect_name, regressors), max_abs_value
    )


def with_residuals(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Add the per-series ``intercept`` and coefficients, and the per-row ``residual``."""
    fitted = sum(
        (F.col(effect_name(x)) * F.col(x) for x in regressors), F.col("intercept")
    )
    residual = F.col(spec.value).cast("double") - fitted
    residual = F.when(
        F.abs(residual) <= RESIDUAL_TOLERANCE * F.col("largest"), 0.0
    ).otherwise(residual)
    return (
        with_effects(panel, spec, regressors)
        .withColumn("residual", residual)
        .drop("largest")
    )


def fit_shared_term_effects(
    totals: DataFrame,
    spec: SeriesSpec,
    span: Span,
    terms: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Fit OLS on a wide, shared design matrix and return the ``effect`` per series and ``term``.

    ``terms`` maps each term to its value in every period of ``span``. Because the design matrix is
    shared, each coefficient is a fixed weighted sum of a series' values. Missing periods contribute
    zero, so ``totals`` needs no gap filling. A term that is collinear with earlier ones is excluded
    from the fit and gets a null effect.
    """
    independent_terms: list[str] = []
    for name in terms:
        if np.linalg.matrix_rank(
            np.array([terms[term] for term in [*independent_terms, name]])
        ) > len(independent_terms):
            independent_terms.append(name)
    pseudoinverse = np.linalg.pinv(
        np.array([terms[name] for name in independent_terms], dtype=float)
    )
    weights = pa.table({spec.time: list(span), "weights": pseudoinverse.tolist()})

    weighted = totals.join(
        F.broadcast(totals.sparkSession.createDataFrame(weights)), spec.time
    )
    value = F.col(spec.value).cast("double")
    weighted_sums = {
        name: F.sum(F.col("weights")[i] * value)
        for i, name in enumerate(independent_terms)
    }
    effects = F.array(*(weighted_sums.get(name, F.lit(None)) for name in terms))
    term_effects = F.arrays_zip(F.lit(list(terms)).alias("term"), F.col("effect"))
    fits = weighted.groupBy(*spec.keys).agg(effects.alias("effect"))
    return fits.select(*spec.keys, F.inline(term_effects))
