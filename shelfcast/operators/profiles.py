"""Data profiling for sales line items: row counts, yearly coverage and amount distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.money import MONEY_TYPE, total, sum_or_null
from shelfcast.operators.filters import (
    AllowedValues,
    filter_not_null,
    filter_allowed_values,
)
from shelfcast.series import SERIES_KEYS

BILLION = 1_000_000_000

# 2**14 HyperLogLog registers: at most about 16 KB per sketch, with a standard error under 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def profile_dataset(sales: DataFrame) -> DataFrame:
    """Return one row with the date range, exact row, store and category counts, and revenue.

    Aggregates per series first, so that the distinct counts do not expand the raw rows.
    """
    series_stats = sales.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
        F.count("*").alias("lines"),
        F.sum("sale_dollars").alias("sales"),
    )
    sales_billions = F.sum("sales").cast("decimal(28,2)") / BILLION
    return series_stats.agg(
        F.min("earliest").alias("earliest_date"),
        F.max("latest").alias("latest_date"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("total_rows"),
        F.count_distinct("store_number").alias("total_stores"),
        F.count_distinct("category_name").alias("total_categories"),
        F.round(sales_billions, 2).cast(MONEY_TYPE).alias("total_sales_billions"),
    )


def yearly_coverage(sales: DataFrame, categories: AllowedValues) -> DataFrame:
    """Report stores, trading days and revenue per given category and year, to spot partial years."""
    filtered = filter_allowed_values(sales, {"category_name": categories})
    return filtered.groupBy("category_name", F.year("date").alias("year")).agg(
        F.count_distinct("store_number").alias("active_stores"),
        F.count_distinct("date").alias("trading_days"),
        sum_or_null("sale_dollars").alias("annual_sales"),
    )


def find_complete_year_window(
    sales: DataFrame, min_coverage_pct: int = 80
) -> DataFrame:
    """Find each category's longest run of consecutive complete years; ties go to the latest run.

    A year is complete if its trading days reach ``min_coverage_pct`` of the category's maximum.
    """
    trading_days_by_year = (
        filter_not_null(sales, "date", "category_name")
        .groupBy("category_name", F.year("date").alias("year"))
        .agg(F.count_distinct("date").alias("days"))
    )
    category_window = Window.partitionBy("category_name")
    complete_years = trading_days_by_year.select(
        "*",
        F.count("*").over(category_window).cast("int").alias("years_seen"),
        F.max("days").over(category_window).alias("most_days"),
    ).filter(100 * F.col("days") >= min_coverage_pct * F.col("most_days"))
    run_id = F.col("year") - F.row_number().over(category_window.orderBy("year"))
    runs = (
        complete_years.withColumn("run", run_id)
        .groupBy("category_name", "years_seen", "run")
        .agg(F.count("*").cast("int").alias("length"), F.max("year").alias("last"))
    )
    longest_run = F.max(F.struct("length", "last"))
    return runs.groupBy("category_name").agg(
        (longest_run["last"] - longest_run["length"] + 1).alias("first_year"),
        longest_run["last"].alias("last_year"),
        F.sum("length").cast("int").alias("complete_years"),
        F.max("years_seen").alias("years_seen"),
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch over ``columns``, skipping rows where any is null."""
    key_hash = F.xxhash64(*columns)
    for column in columns:
        key_hash = F.when(F.col(column).isNotNull(), key_hash)
    return F.hll_sketch_agg(key_hash, SKETCH_BITS)


def approx_dataset_profile(sales: DataFrame) -> DataFrame:
    """Profile sales with approximate distinct counts, in one pass that shuffles only sketches."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(_distinct_sketch(*columns))

    return sales.agg(
        F.count("*").alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        estimate_distinct("line_id").alias("approx_lines"),
        estimate_distinct("store_number").alias("approx_stores"),
        estimate_distinct("category_name").alias("approx_categories"),
        estimate_distinct(*SERIES_KEYS).alias("approx_series"),
        estimate_distinct(*SERIES_KEYS, "date").alias("approx_series_days"),
    )


def build_monthly_summaries(sales: DataFrame) -> DataFrame:
    """Build one bounded-size row per category and month, with exact totals and store sketches."""
    return (
        filter_not_null(sales, "date", "category_name")
        .groupBy("category_name", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            total("sale_dollars").alias("monthly_sales"),
            _distinct_sketch("store_number").alias("stores"),
            _distinct_sketch("store_number", "date").alias("store_days"),
        )
    )


def coverage_from_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries to yearly coverage, per category and overall (null category)."""
    return (
        summaries.withColumn("year", F.year("month"))
        .groupingSets([["category_name", "year"], ["year"]], "category_name", "year")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("monthly_sales").alias("annual_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("approx_stores"),
            F.hll_sketch_estimate(F.hll_union_agg("store_days")).alias(
                "approx_store_days"
            ),
        )
    )


def approx_order_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``sale_dollars`` quantiles per category and year. Each is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("sale_dollars", probabilities, QUANTILE_ACCURACY)
    return (
        filter_not_null(sales, "date", "category_name", "sale_dollars")
        .groupBy("category_name", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
