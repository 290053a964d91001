"""Auto-ARIMA preprocessing: validate a panel and pack it into one row per series.

The value column is aliased to ``y`` and the regressors to ``x0``, ``x1``, etc., so user column
names cannot collide with internal columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import sequences
from shelfcast.operators.panels import pack_series, spread_series
from shelfcast.series import SeriesSpec

MIN_PERIODS = 20

# A run without sales counts as inactive, rather than slow, if at least this many sales were
# expected at the series' usual rate. The last three years count as trading however late it opened,
# and a closure must last well over a year so that an off-season is not mistaken for one.
MISSED_SALES_THRESHOLD = 10
LEAST_TRADING_DAYS = 3 * 364
LEAST_CLOSURE_DAYS = 400

# Larger values, infinities and NaN (which Spark sorts above all numbers) are treated as missing.
MAX_ABS_VALUE = 1e50


def get_regressor_aliases(regressors: Sequence[str]) -> list[str]:
    """Return the internal column names for the regressors: ``x0``, ``x1``, etc."""
    return [f"x{i}" for i in range(len(regressors))]


def sanitize_panel(
    panel: DataFrame, spec: SeriesSpec, regressors: Sequence[str]
) -> DataFrame:
    """Cast the value and regressors to finite doubles or null, keeping the ``original`` value."""
    alias_pairs = zip(
        ["y", *get_regressor_aliases(regressors)], [spec.value, *regressors]
    )
    numeric_cols = (
        F.expr(
            f"if(abs(double(`{name}`)) < {MAX_ABS_VALUE}, double(`{name}`), NULL) AS {alias}"
        )
        for alias, name in alias_pairs
    )
    original = F.col(spec.value).alias("original")
    return spread_series(panel, spec).select(*spec.grain, original, *numeric_cols)


def pack_history(
    df: DataFrame,
    spec: SeriesSpec,
    regressor_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack each series into one row, with arrays for ``y``, ``regressor_cols`` and ``extra_cols``.

    ``is_fitted`` marks non-constant series of sufficient length with no gaps, duplicate periods or
    nulls. Other series fall back to ``mean_value``. ``trading`` is set to 1 for every period.
    """
    columns = {name: F.col(name) for name in ["y", *regressor_cols, *extra_cols]}
    # NaN never matches, so array_contains is null iff an element is. A lambda would skip codegen.
    not_null_checks = (
        f"array_contains({name}, double('nan')) IS NOT NULL"
        for name in ["y", *regressor_cols]
    )
    is_fitted = F.expr(f"""
        periods = sequence(periods[0], last_period, INTERVAL {spec.step} DAYS)
        AND {" AND ".join(not_null_checks)}
        AND size(y) >= {MIN_PERIODS}
        AND array_min(y) < array_max(y)
    """)
    mean = F.zeroifnull(sequences.stable_mean(F.array_compact("y")))
    series = pack_series(df, spec, **columns)
    trading = F.array_repeat(F.lit(1.0), F.size("y"))
    return series.withColumns(
        {"is_fitted": is_fitted, "mean_value": mean, "trading": trading}
    )


def with_trading_flag(
    series: DataFrame, step: int, regressor_cols: Sequence[str]
) -> DataFrame:
    """Set ``trading`` in packed series: 0 before a late opening and after a closure, else 1.

    The model has separate terms for each state, so all periods are fitted without inactive ones
    diluting the seasonality. Only periods with no regressor flag set are used to detect activity.
    """
    # Do not reference columns in these lambdas: Spark would inline and recompute them per element.
    has_sales = F.transform("y", lambda value: value != 0)
    for x in regressor_cols:
        has_sales = F.zip_with(has_sales, x, lambda acc, flag: acc & (flag != 1))
    activity_df = series.withColumn("sold", has_sales).selectExpr(
        "*",
        f"least(array_position(sold, true) - 1, size(y) - {LEAST_TRADING_DAYS // step}) AS before",
        "array_position(reverse(sold), true) - 1 AS since",
        "size(array_remove(sold, false)) AS sales",
    )

    def count_inactive(gap_col: str, min_days: int) -> Column:
        meets_threshold = (
            f"sales * {gap_col} >= {MISSED_SALES_THRESHOLD} * (size(y) - {gap_col})"
        )
        return F.expr(
            f"if({meets_threshold} AND {gap_col} * {step} >= {min_days}, int({gap_col}), 0)"
        )

    bounds = {
        "opening": count_inactive("before", 0),
        "closure": count_inactive("since", LEAST_CLOSURE_DAYS),
    }
    trading = F.concat(
        F.expr("array_repeat(0d, opening)"),
        F.expr("array_repeat(1d, size(y) - opening - closure)"),
        F.expr("array_repeat(0d, closure)"),
    )
    return (
        activity_df.withColumns(bounds)
        .withColumn("trading", trading)
        .select(*series.columns)
    )
