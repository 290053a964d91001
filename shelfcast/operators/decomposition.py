"""Spike removal, level shift adjustment and seasonal decomposition for gap-free series.

Each step uses per-series window functions, so steps can be chained without a shuffle once the
panel is partitioned by series. The windows look ahead, so remove any holdout first to avoid
leakage. Values are doubles; using whole cents keeps sums exact and tie comparisons reliable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.series import WEEKS_PER_YEAR, SeriesSpec

# Scale factor from median absolute deviation (MAD) to standard deviation for normal data.
SIGMA_PER_MAD = 1.4826

# Number of periods by which the start of a season may vary between cycles.
SEASON_SLACK = 2


def _median(sorted_col: str) -> Column:
    """Return the median of the first ``size(_nearby)`` elements of a sorted array."""
    low = "shiftright(size(_nearby) - 1, 1)"
    high = "shiftright(size(_nearby), 1)"
    return F.expr(f"(get({sorted_col}, {low}) + get({sorted_col}, {high})) / 2")


def _sorted_absolute_deviations(width: int) -> Column:
    """Return the sorted absolute deviations from the window median, padded with NaN.

    An array without nulls is sorted unboxed, and the generated code stays small enough to compile.
    """
    deviations = (
        f"coalesce(abs(get(_nearby, {i}) - local_median), double('nan'))"
        for i in range(2 * width + 1)
    )
    return F.expr(f"sort_array(array({', '.join(deviations)}))")


def clean_spikes(
    panel: DataFrame,
    spec: SeriesSpec,
    width: int = 6,
    k: float = 3,
    exempt: Column | bool = False,
) -> DataFrame:
    """Apply a Hampel filter, adding ``local_median``, ``is_spike`` and the ``cleaned`` value.

    A spike is more than ``k`` robust standard deviations from the rolling median over ``width``
    periods on each side, and is replaced by that median. ``exempt`` rows are unchanged, as are rows
    whose window has zero MAD because most values are equal, as in sparse series.
    """
    value = F.col(spec.value)
    median = F.col("local_median")
    window_values = F.collect_list(value).over(spec.around(width))
    stats = panel.withColumns(
        {"_nearby": F.sort_array(window_values), "_exempt": F.lit(exempt)}
    )
    stats = stats.withColumn("local_median", _median("_nearby"))
    stats = stats.withColumn("_distances", _sorted_absolute_deviations(width))
    mad_score = F.try_divide(F.abs(value - median), _median("_distances"))
    is_outlier = F.coalesce(mad_score > round(k * SIGMA_PER_MAD, 12), F.lit(False))
    return (
        stats.withColumn("is_spike", ~F.col("_exempt") & is_outlier)
        .withColumn("cleaned", F.when(F.col("is_spike"), median).otherwise(value))
        .drop("_nearby", "_distances", "_exempt")
    )


def recurs_seasonally(
    delta: Column, spec: SeriesSpec, season: int, slack: int = SEASON_SLACK
) -> Column:
    """Check if a non-zero ``delta`` recurs with the same sign about one season earlier or later."""
    previous_season, next_season = (
        F.sum(delta).over(spec.ordered.rowsBetween(offset - slack, offset + slack))
        for offset in (-season, season)
    )
    return F.greatest(delta * previous_season, delta * next_season, F.lit(0.0)) > 0


def adjust_level_shifts(
    panel: DataFrame,
    spec: SeriesSpec,
    width: int = 13,
    k: float = 3,
    season: int | None = None,
) -> DataFrame:
    """Add ``is_shift``, ``shift_size`` and the value ``adjusted`` to the series' latest level.

    For each period, the mean of the ``width`` periods starting there is compared with the mean of
    the preceding ``width``. A difference above ``k`` pooled standard deviations is a candidate. It
    is a level shift if no larger candidate is fewer than ``width`` periods away; ties go to the
    earliest. If the ``season`` length is given, candidates that recur about one season earlier or
    later are excluded.
    """
    value = F.col(spec.value)
    forward_window = spec.ordered.rowsBetween(0, width - 1)
    stats = panel.withColumns(
        {
            "_sum": F.sum(value).over(forward_window),
            "_variance": F.var_pop(value).over(forward_window),
        }
    )

    def lag_by_width(col_name: str) -> Column:
        return F.lag(col_name, width).over(spec.ordered)

    endpoint_sum = lag_by_width(spec.value) + F.lead(value, width - 1).over(
        spec.ordered
    )
    jump = F.col("_sum") - lag_by_width("_sum")
    pooled_stddev = F.sqrt((F.col("_variance") + lag_by_width("_variance")) / 2)
    is_candidate = endpoint_sum.isNotNull() & (F.abs(jump) > k * width * pooled_stddev)
    candidates = stats.withColumn("_jump", F.when(is_candidate, jump).otherwise(0.0))

    def max_abs_jump(start: int, end: int) -> Column:
        return F.max(F.abs("_jump")).over(spec.ordered.rowsBetween(start, end))

    is_shift = (F.abs("_jump") > max_abs_jump(1 - width, -1)) & (
        F.abs("_jump") == max_abs_jump(0, width - 1)
    )
    if season:
        is_shift &= ~recurs_seasonally(F.col("_jump"), spec, season)
    shifts = candidates.withColumn("is_shift", F.coalesce(is_shift, F.lit(False)))
    accepted_jump = F.when(F.col("is_shift"), F.col("_jump")).otherwise(0.0)
    future_jumps = F.sum(accepted_jump).over(spec.whole) - F.sum(accepted_jump).over(
        spec.so_far
    )
    adjusted = shifts.withColumns(
        {"shift_size": accepted_jump / width, "adjusted": value + future_jumps / width}
    )
    return adjusted.drop("_sum", "_variance", "_jump")


def seasonal_components(
    panel: DataFrame, spec: SeriesSpec, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Add ``phase``, ``trend``, ``seasonal`` and ``remainder`` by classical additive decomposition.

    The trend is a centred moving average over one cycle and is null at both ends of the series. The
    seasonal component is the mean detrended value per phase, centred to sum to zero over a cycle.
    """
    value = F.col(spec.value)
    half_period = period // 2
    running_sum = F.sum(value).over(spec.so_far)
    # For an even period, the two endpoints get half weight to keep the moving average centred.
    endpoint_weight = 1.0 if period % 2 else 0.5
    indexed = panel.withColumns(
        {
            "_position": F.row_number().over(spec.ordered) - 1,
            "_through": running_sum - (1 - endpoint_weight) * value,
            "_before": running_sum - endpoint_weight * value,
        }
    )
    window = spec.ordered
    centred_sum = F.lead("_through", half_period).over(window) - F.lag(
        "_before", half_period
    ).over(window)
    phase_window = Window.partitionBy(*spec.keys, "phase")
    first_cycle_effect = F.when(F.col("_position") < period, F.col("_effect"))
    return (
        indexed.withColumns(
            {"phase": F.col("_position") % period, "trend": centred_sum / period}
        )
        .withColumn("_effect", F.avg(value - F.col("trend")).over(phase_window))
        .withColumn(
            "seasonal",
            F.col("_effect")
            - F.avg(first_cycle_effect).over(Window.partitionBy(*spec.keys)),
        )
        .withColumn("remainder", value - F.col("trend") - F.col("seasonal"))
        .drop("_position", "_through", "_before", "_effect")
    )
