"""Baseline forecasts, used to benchmark models and as a fallback where no model fits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import sequences
from shelfcast.functions.dates import periods_between
from shelfcast.functions.money import CENTS_PER_DOLLAR, to_cents
from shelfcast.operators.panels import pack_series
from shelfcast.series import WEEKS_PER_YEAR, SeriesSpec, Span

# This scale makes even a 52-week mean an integer, so equally accurate methods tie exactly.
UNITS_PER_DOLLAR = CENTS_PER_DOLLAR * WEEKS_PER_YEAR


def _build_benchmark_forecasts(history: Column, horizon: int) -> dict[str, Column]:
    """Return forecasts by method, in priority order. Requires at least a year of history."""
    if horizon > WEEKS_PER_YEAR:
        raise ValueError("benchmarks reach at most a year ahead")
    last_year = F.slice(history, -WEEKS_PER_YEAR, WEEKS_PER_YEAR)
    return {
        "last_value": F.array_repeat(F.try_element_at(history, F.lit(-1)), horizon),
        "mean_52": F.array_repeat(sequences.mean(last_year), horizon),
        "seasonal_naive": F.slice(last_year, 1, horizon),
    }


def _split_holdout(panel: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Pack each series as ``y`` and split it into ``history`` and ``horizon`` final ``actuals``."""
    series = pack_series(panel, spec, y=to_cents(spec.value) * WEEKS_PER_YEAR)
    history = F.slice("y", 1, F.greatest(F.size("y") - horizon, F.lit(0)))
    return series.withColumns(
        {"history": history, "actuals": F.slice("y", -horizon, horizon)}
    )


def _absolute_errors(forecasts: Column) -> Column:
    return F.zip_with(
        "actuals", forecasts, lambda actual, forecast: F.abs(actual - forecast)
    )


def score_benchmarks(panel: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Score each method on the last ``horizon`` weeks of every gap-free series.

    ``mase`` scales the MAE by the mean absolute week-over-week change before the holdout.
    """
    history = F.col("history")
    method_errors = [
        F.struct(
            F.lit(method).alias("method_name"),
            _absolute_errors(forecasts).alias("misses"),
        )
        for method, forecasts in _build_benchmark_forecasts(history, horizon).items()
    ]
    mase_scale = sequences.mean(
        F.transform(sequences.differences(history), lambda v: F.abs(v))
    )
    errors_df = (
        _split_holdout(panel, spec, horizon)
        .withColumn("usual_change", mase_scale)
        .select(
            *spec.keys, "actuals", "usual_change", F.inline(F.array(*method_errors))
        )
    )
    mae = sequences.mean(F.col("misses"))
    relative_errors = F.zip_with(
        "misses", "actuals", lambda err, actual: F.try_divide(err, actual)
    )
    return errors_df.select(
        *spec.keys,
        "method_name",
        (mae / UNITS_PER_DOLLAR).alias("mae"),
        (100 * sequences.mean(F.array_compact(relative_errors))).alias("mape_pct"),
        F.try_divide(mae, "usual_change").alias("mase"),
    )


def forecast_with_best_benchmark(
    panel: DataFrame, spec: SeriesSpec, horizon: int
) -> DataFrame:
    """Forecast each series using the method with the lowest MAE on its last ``horizon`` weeks."""
    holdout_forecasts = _build_benchmark_forecasts(F.col("history"), horizon)
    final_forecasts = _build_benchmark_forecasts(F.col("y"), horizon)
    candidates = [
        F.struct(
            F.coalesce(
                sequences.mean(_absolute_errors(holdout_forecasts[method])),
                F.lit(float("inf")),
            ).alias("miss"),
            F.lit(priority).alias("preference"),
            F.lit(method).alias("method"),
            final_forecasts[method].alias("forecasts"),
        )
        for priority, method in enumerate(holdout_forecasts)
    ]
    best_df = _split_holdout(panel, spec, horizon).withColumn(
        "best", F.least(*candidates)
    )
    steps = best_df.select(
        "*", F.posexplode_outer("best.forecasts").alias("before", "forecast")
    )
    return steps.select(
        F.date_add("last_period", (F.col("before") + 1) * spec.step).alias(
            "forecast_date"
        ),
        *spec.keys,
        F.col("best.method").alias("method_name"),
        (F.col("best.miss") / UNITS_PER_DOLLAR).alias("validation_mae"),
        (F.col("forecast") / UNITS_PER_DOLLAR).alias("forecast_value"),
    )


def croston(
    totals: DataFrame, spec: SeriesSpec, span: Span, alpha: float = 0.1
) -> DataFrame:
    """Estimate intermittent demand with Croston's method: smoothed size / smoothed interval.

    Only periods with positive sales count as demand, so ``totals`` does not need gap filling.
    """
    period_index = periods_between(F.lit(span.first), spec.time, spec.step) + 1.0
    size = F.col(spec.value).cast("double")
    demand = F.struct(
        period_index.alias("number"), period_index.alias("interval"), size.alias("size")
    )
    series = (
        totals.filter(span.covers(spec.time))
        .groupBy(*spec.keys)
        .agg(F.sort_array(F.collect_list(F.when(size > 0, demand))).alias("demands"))
    )

    def smooth(state: Column, current: Column) -> Column:
        interval = current["number"] - state["number"]
        return F.struct(
            current["number"].alias("number"),
            ((1 - alpha) * state["interval"] + alpha * interval).alias("interval"),
            ((1 - alpha) * state["size"] + alpha * current["size"]).alias("size"),
        )

    smoothed = F.aggregate(
        sequences.drop_first(F.col("demands"), 1), F.get("demands", 0), smooth
    )
    rate = F.col("smoothed.size") / F.col("smoothed.interval")
    return series.withColumn("smoothed", smoothed).select(
        *spec.keys,
        F.size("demands").cast("bigint").alias("demand_weeks"),
        F.col("smoothed.size").alias("smoothed_size"),
        F.col("smoothed.interval").alias("smoothed_interval"),
        F.coalesce(rate, F.lit(0.0)).alias("weekly_rate"),
    )


def croston_tsb(
    totals: DataFrame, spec: SeriesSpec, span: Span, beta: float = 0.1
) -> DataFrame:
    """Estimate the Teunter-Syntetos-Babai ``weekly_rate``: Croston's size times demand probability.

    The probability is smoothed in every period, including those without demand, so the rate
    decays towards 0 once a series stops selling.
    """
    age = periods_between(spec.time, F.lit(span.last), spec.step)
    weight = F.when(F.col(spec.value) > 0, beta * (1 - beta) ** age).otherwise(0.0)
    grouped = totals.filter(span.covers(spec.time)).groupBy(*spec.keys)
    probabilities = grouped.agg(F.sum(weight).alias("chance"))
    joined_df = probabilities.join(croston(totals, spec, span), list(spec.keys))
    rate = F.col("chance") * F.zeroifnull("smoothed_size")
    return joined_df.select(*spec.keys, rate.alias("weekly_rate"))
