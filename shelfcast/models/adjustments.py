"""Cross-series forecast post-processing: hierarchical reconciliation and interval calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scaled errors are rounded up to this many bits of precision to bound their cardinality per group.
ERROR_DIGITS = 12


def reconcile(
    series_df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reconcile series forecasts with independent forecasts of their totals grouped by ``keys``.

    The discrepancy is distributed across the series and their aggregate in proportion to forecast
    variance, which is the weighted least-squares solution. Adds ``reconciled_value`` to each
    series, plus the aggregate before (``whole_value``) and after (``reconciled_whole``) adjustment.
    """
    join_keys = [*keys, "forecast_timestamp"]
    variance = F.col("standard_error") ** 2
    bottom_up_df = series_df.groupBy(join_keys).agg(
        F.sum("forecast_value").alias("summed"),
        F.sum(variance).alias("summed_variance"),
    )
    discrepancy = F.col("forecast_value") - F.col("summed")
    adjustment_factor = F.zeroifnull(
        F.try_divide(discrepancy, F.col("summed_variance") + variance)
    )
    adjustments_df = aggregates_df.join(bottom_up_df, join_keys).select(
        *join_keys,
        adjustment_factor.alias("pull"),
        F.col("forecast_value").alias("whole_value"),
        (F.col("summed") + adjustment_factor * F.col("summed_variance")).alias(
            "reconciled_whole"
        ),
    )
    reconciled = F.col("forecast_value") + F.col("pull") * variance
    return (
        series_df.join(adjustments_df, join_keys)
        .withColumn("reconciled_value", reconciled)
        .drop("pull")
    )


def interval_multipliers(
    aligned_df: DataFrame, keys: Sequence[str], level: float
) -> DataFrame:
    """Return each group's standard error ``multiplier`` that covers ``level`` of past actuals.

    Uses split conformal calibration, which assumes that future errors resemble past ones but not
    that they are normally distributed. Of ``n`` errors, it selects rank ``ceil((n + 1) * level)``.
    A nonzero error with a standard error of 0 is treated as infinite. If that rank does not exist
    or its error is infinite, the coverage level is unattainable and the multiplier is null.
    """
    abs_error = F.abs(F.col("actual_sales") - F.col("forecast_value"))
    scaled_error = F.try_divide(abs_error, "standard_error")
    bin_width = F.pow(2.0, F.floor(F.log2(scaled_error)) - ERROR_DIGITS)
    binned_error = F.when(abs_error == 0, 0.0).otherwise(
        F.ceil(scaled_error / bin_width) * bin_width
    )
    histogram_df = aligned_df.groupBy(*keys, binned_error.alias("scaled")).count()

    group_window = Window.partitionBy(*keys)
    target_rank = F.ceil(F.round((F.sum("count").over(group_window) + 1) * level, 6))
    meets_coverage = (
        F.sum("count").over(group_window.orderBy(F.asc_nulls_last("scaled")))
        >= target_rank
    )
    ranked_df = histogram_df.withColumn(
        "enough", F.when(meets_coverage, F.col("scaled"))
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum("count").alias("past_errors"), F.min("enough").alias("multiplier")
    )
