"""Previews, sorted reports and revenue rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.money import total, sum_or_null
from shelfcast.operators.filters import (
    AllowedValues,
    filter_not_null,
    filter_allowed_values,
    filter_years,
)
from shelfcast.operators.panels import alias_columns
from shelfcast.series import SERIES_KEYS, Span
from shelfcast.sources.folders import materialized

STORE_LABELS = ("store_number", "store_name", "city")

# ABC thresholds: a series qualifies if higher-ranked series hold less than this percent of sales.
TIER_A_PERCENT, TIER_B_PERCENT = 80, 95


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sort_report(report: DataFrame, *order_by: str | int | Column) -> DataFrame:
    """Sort ascending, nulls first, by column names, expressions or 1-based positions."""
    return report.orderBy(*order_by)


def top_k_by_sales(
    sales: DataFrame, keys: Sequence[str], k: int, **measures: Column
) -> DataFrame:
    """Return the top ``k`` groups by ``total_sales``, breaking ties by ascending keys."""
    totals = sales.groupBy(*keys).agg(
        sum_or_null("sale_dollars").alias("total_sales"), *alias_columns(measures)
    )
    return totals.orderBy(
        F.desc_nulls_last("total_sales"), *map(F.asc_nulls_last, keys)
    ).limit(k)


def top_categories(sales: DataFrame, since: int, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by revenue from year ``since`` on, with bottles sold."""
    recent_sales = filter_years(sales, "date", since)
    return top_k_by_sales(
        recent_sales, ["category_name"], k, total_bottles=F.sum("bottles_sold")
    )


def top_stores(sales: DataFrame, since: int, k: int = 10) -> DataFrame:
    """Return the top ``k`` stores by revenue from year ``since`` on.

    Groups by raw store name, so a renamed store is ranked separately under each name.
    """
    return top_k_by_sales(filter_years(sales, "date", since), STORE_LABELS, k)


def top_stores_in_scope(
    sales: DataFrame, date_range: Span, categories: AllowedValues, k: int = 10
) -> DataFrame:
    """Return the top ``k`` stores by revenue within the given date range and categories."""
    filtered = filter_allowed_values(
        sales.filter(date_range.covers("date")), {"category_name": categories}
    )
    return top_k_by_sales(filtered, STORE_LABELS, k)


def rank_series(sales: DataFrame) -> DataFrame:
    """Rank every series with positive sales, overall and in its category, with cumulative shares.

    Range partitioning avoids moving all series, or a whole category, into a single task. A rank is
    the row number within a partition plus an offset computed from one summary row per partition.
    """
    sort_order = [F.desc("total_sales"), *SERIES_KEYS]
    grouped = filter_not_null(sales, *SERIES_KEYS).groupBy(*SERIES_KEYS)
    positive_totals = grouped.agg(total("sale_dollars").alias("total_sales")).filter(
        "total_sales > 0"
    )
    # Range boundaries are sampled, so materialize the result to keep them stable across reuse.
    partitioned = materialized(
        positive_totals.repartitionByRange(*sort_order).withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(column: str, *partition_by: str | Column) -> Column:
        window = Window.partitionBy(*partition_by).orderBy("range")
        return F.sum(column).over(window) - F.col(column)

    # A single window partition is safe here: there is only one row per shuffle partition.
    constant_key = F.col("range").isNotNull()
    range_totals = partitioned.groupBy("range").agg(
        F.count("*").alias("n"), F.sum("total_sales").alias("sum")
    )
    overall_offsets = range_totals.select(
        "range",
        sum_preceding("n", constant_key).alias("series_before"),
        sum_preceding("sum", constant_key).alias("sales_before"),
        F.sum("sum").over(Window.partitionBy(constant_key)).alias("all_sales"),
    )
    category_offsets = (
        partitioned.groupBy("range", "category_name")
        .count()
        .select(
            "range",
            "category_name",
            sum_preceding("count", "category_name").alias("peers_before"),
        )
    )

    range_window = Window.partitionBy("range").orderBy(*sort_order)
    category_window = Window.partitionBy("range", "category_name").orderBy(*sort_order)
    locally_ranked = partitioned.select(
        "*",
        F.row_number().over(range_window).alias("place"),
        F.sum("total_sales").over(range_window).alias("range_sales"),
        F.row_number().over(category_window).alias("category_place"),
    )
    cumulative_sales = F.col("sales_before") + F.col("range_sales")
    preceding_sales_x100 = 100 * (cumulative_sales - F.col("total_sales"))
    return (
        locally_ranked.join(overall_offsets, "range")
        .join(category_offsets, ["range", "category_name"])
        .select(
            *SERIES_KEYS,
            "total_sales",
            (F.col("series_before") + F.col("place")).alias("overall_rank"),
            (F.col("peers_before") + F.col("category_place")).alias("category_rank"),
            (cumulative_sales.cast("double") / F.col("all_sales").cast("double")).alias(
                "cumulative_share"
            ),
            F.when(preceding_sales_x100 < TIER_A_PERCENT * F.col("all_sales"), "A")
            .when(preceding_sales_x100 < TIER_B_PERCENT * F.col("all_sales"), "B")
            .otherwise("C")
            .alias("revenue_tier"),
        )
    )
