"""Statistics of a series stored as a time-ordered array of doubles, computed in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KPSS_LAGS = 4
KPSS_CRITICAL_VALUE = 0.463


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, even if ``func`` references it in a loop over an array."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of the array elements."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean(values: Column) -> Column:
    """Return the mean of the array, or null if it is empty."""
    return _evaluate_once(values, lambda arr: F.try_divide(array_sum(arr), F.size(arr)))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product over the positions present in both arrays."""
    return array_sum(
        F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    )


def drop_first(values: Column, n: int | Column) -> Column:
    """Drop the first ``n`` elements of the array."""
    return F.slice(values, n + 1, F.size(values))


def differences(values: Column) -> Column:
    """Return the first differences of the series."""
    return F.array_compact(
        F.zip_with(drop_first(values, 1), values, lambda cur, prev: cur - prev)
    )


def stable_mean(values: Column) -> Column:
    """Return the mean, avoiding rounding error when all values are equal."""

    def compute_mean(arr: Column) -> Column:
        minimum = F.array_min(arr)
        return F.when(
            minimum < F.array_max(arr), array_sum(arr) / F.size(arr)
        ).otherwise(minimum)

    return _evaluate_once(values, compute_mean)


def deviations(values: Column) -> Column:
    """Return deviations from the mean, which are exactly zero for a constant series."""

    def subtract_mean(arr: Column) -> Column:
        return _evaluate_once(
            stable_mean(arr), lambda avg: F.transform(arr, lambda x: x - avg)
        )

    return _evaluate_once(values, subtract_mean)


def variance(values: Column) -> Column:
    """Return the population variance, or null if the array is empty."""
    return mean(
        F.transform(deviations(values), lambda deviation: deviation * deviation)
    )


def partial_autocorrelations(acf: Column) -> Column:
    """Compute partial autocorrelations from the ACF using the Durbin-Levinson recursion."""

    def increment_order(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        reversed_weights = F.reverse(state["weights"])
        pacf = F.try_divide(
            correlation - dot(reversed_weights, acf), 1 - dot(weights, acf)
        )

        def update_state(reflection: Column) -> Column:
            updated_weights = F.zip_with(
                weights, reversed_weights, lambda a, b: a - reflection * b
            )
            return F.struct(
                F.concat(updated_weights, F.array(reflection)).alias("weights"),
                F.concat(state["partials"], F.array(reflection)).alias("partials"),
            )

        return _evaluate_once(pacf, update_state)

    empty_array = F.array().cast("array<double>")
    initial_state = F.struct(
        empty_array.alias("weights"), empty_array.alias("partials")
    )
    return F.aggregate(acf, initial_state, increment_order)["partials"]


def ljung_box(acf: Column, n: Column) -> Column:
    """Compute the Ljung-Box statistic from the ACF of ``n`` values; 0 if all its lags are null."""
    terms = F.transform(acf, lambda r, index: F.try_divide(r * r, n - index - 1))
    return n * (n + 2) * array_sum(F.array_compact(terms))


def kpss(values: Column, lags: int = KPSS_LAGS) -> Column:
    """Compute the KPSS level-stationarity statistic (Bartlett weights); 0 for a constant series."""

    def accumulate(state: Column, value: Column) -> Column:
        partial_sum = state[0] + value
        return F.array(partial_sum, state[1] + partial_sum * partial_sum)

    def compute_statistic(centred: Column) -> Column:
        def weighted_product(lag: Column) -> Column:
            weight = F.when(lag == 0, 1.0).otherwise(2 * (1 - lag / (lags + 1)))
            return weight * dot(centred, drop_first(centred, lag))

        squared_sums = F.aggregate(
            centred, F.array(F.lit(0.0), F.lit(0.0)), accumulate
        )[1]
        long_run_sum = array_sum(
            F.transform(F.sequence(F.lit(0), F.lit(lags)), weighted_product)
        )
        return F.coalesce(
            F.try_divide(squared_sums, F.size(centred) * long_run_sum), F.lit(0.0)
        )

    return _evaluate_once(deviations(values), compute_statistic)


def differencing_order(kpss_level: Column, kpss_differenced: Column) -> Column:
    """Return the lowest differencing order that passes the KPSS test at 5%, capped at 2."""
    return (
        F.when(kpss_level <= KPSS_CRITICAL_VALUE, 0)
        .when(kpss_differenced <= KPSS_CRITICAL_VALUE, 1)
        .otherwise(2)
    )
