"""Forecast error aggregates and helpers for normal prediction intervals."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normal quantiles for common interval levels, hard-coded so that bounds are exactly reproducible.
Z_SCORES = {0.9: 1.6448536269514722, 0.95: 1.959963984540054}


def mae(actual: Column, forecast: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(actual - forecast))


def rmse(actual: Column, forecast: Column) -> Column:
    """Root mean squared error."""
    return F.sqrt(F.avg((actual - forecast) * (actual - forecast)))


def mape(actual: Column, forecast: Column) -> Column:
    """Mean absolute percentage error over non-zero actuals; the denominator keeps its sign."""
    return 100 * F.avg(F.try_divide(F.abs(actual - forecast), actual))


def wape(actual: Column, forecast: Column) -> Column:
    """Weighted absolute percentage error; unlike MAPE, it includes weeks with zero actuals."""
    return 100 * F.try_divide(F.sum(F.abs(actual - forecast)), F.sum(F.abs(actual)))


def z_score(level: float) -> float:
    """Return the z-score for a two-sided normal interval with coverage ``level``."""
    if not 0 < level < 1:
        raise ValueError(f"an interval's level must lie between 0 and 1, not {level}")
    return Z_SCORES.get(level, NormalDist().inv_cdf((1 + level) / 2))


def get_bound_column_names(level: float) -> tuple[str, str]:
    """Return the bound column names for ``level``, such as ``lower_90`` and ``upper_90``."""
    percent = f"{100 * level:g}".replace(".", "_")
    return f"lower_{percent}", f"upper_{percent}"
