"""Data quality audits of sale lines and reports on the impact of cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_to_date, periods_between, get_week_start
from shelfcast.functions.money import total, sum_or_null
from shelfcast.operators.filters import filter_not_null, flag_excluded
from shelfcast.settings import Settings
from shelfcast.sources.folders import materialized

STORE_AND_NAME = ["store_number", "store_name"]

VALID = "valid"


def staging_audit(staged: DataFrame) -> DataFrame:
    """Report row count, date range and revenue per store, raw name and category to spot renames."""
    return staged.groupBy(*STORE_AND_NAME, "category_name").agg(
        F.count("*").alias("total_rows"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
        sum_or_null("sale_dollars").alias("total_sales"),
    )


def with_validation_verdict(lines: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation rule that a line fails, or ``valid``.

    Returns, zero amounts and duplicates are not validation failures.
    """

    def is_blank(col_name: str) -> Column:
        return F.coalesce(F.trim(col_name), F.lit("")) == ""

    has_null_measure = (
        F.isnull("bottles_sold")
        | F.isnull("sale_dollars")
        | F.isnull("volume_sold_liters")
    )
    verdict = (
        F.when(F.isnull("date"), "no_date")
        .when(is_blank("store_number"), "no_store")
        .when(is_blank("category_name"), "no_category")
        .when(has_null_measure, "no_measure")
        .when(F.signum("bottles_sold") * F.signum("sale_dollars") < 0, "sign_conflict")
        .otherwise(VALID)
    )
    return lines.withColumn("verdict", verdict)


def count_by_verdict(validated: DataFrame) -> DataFrame:
    """Aggregate line count and sales by load month and verdict."""
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month")
    return validated.groupBy(load_month.alias("load_month"), "verdict").agg(
        F.count("*").alias("line_count"), total("sale_dollars").alias("total_sales")
    )


def audit_daily_volume(
    sales: DataFrame, calendar: DataFrame, weeks: int = 4
) -> DataFrame:
    """Add store count, line count, sales and the low-volume flag ``is_thin`` to a daily calendar.

    Gap filling silently turns a missing load into zeros. A non-holiday is flagged if its line count
    is below half of ``usual_lines``, the median for that weekday over ``weeks`` weeks on each side.
    """
    daily_volume = sales.groupBy("date").agg(
        F.count_distinct("store_number").alias("active_stores"),
        F.count("*").alias("line_count"),
        total("sale_dollars").alias("total_sales"),
    )
    weekday_window = (
        Window.partitionBy(F.weekday("date")).orderBy("date").rowsBetween(-weeks, weeks)
    )
    is_low_volume = (2 * F.col("line_count") < F.col("usual_lines")) & (
        F.col("is_holiday") == 0
    )
    return (
        calendar.join(daily_volume, "date", "left")
        .fillna(0, daily_volume.columns[1:])
        .withColumn("usual_lines", F.percentile("line_count", 0.5).over(weekday_window))
        .withColumn("is_thin", is_low_volume)
    )


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Aggregate line count and sales by sale year and ingestion delay in calendar weeks.

    ``arrived_share`` is the cumulative fraction of the year's lines loaded within that delay.
    """
    delay = periods_between(
        get_week_start("date"), get_week_start(timestamp_to_date("loaded_at"))
    )
    delays = (
        filter_not_null(lines, "date")
        .groupBy(
            F.year("date").alias("year"),
            F.greatest(delay, F.lit(0)).alias("weeks_later"),
        )
        .agg(
            F.count("*").alias("line_count"), total("sale_dollars").alias("total_sales")
        )
    )
    year_window = Window.partitionBy("year")
    line_total = F.sum("line_count")
    cumulative_share = line_total.over(
        year_window.orderBy("weeks_later")
    ) / line_total.over(year_window)
    return delays.withColumn("arrived_share", cumulative_share)


def store_name_history(sales: DataFrame) -> DataFrame:
    """Label raw store names as ``current``, ``former`` or ``stray`` and propose a canonical name.

    A name seen on only one day is ``stray`` if the store has another name seen on multiple days.
    The current name is the most recently seen of the rest, with ties broken by most days seen and
    then lexicographically.
    """
    name_stats = materialized(
        filter_not_null(sales, "date", *STORE_AND_NAME)
        .groupBy(*STORE_AND_NAME)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days_seen"),
            total("sale_dollars").alias("total_sales"),
        )
    )
    seen_once = F.col("days_seen") == 1
    sort_key = F.struct(
        seen_once, -F.unix_date("last_date"), -F.col("days_seen"), "store_name"
    )
    canonical_names = name_stats.groupBy("store_number").agg(
        F.min_by("store_name", sort_key).alias("proposed_name"),
        F.max("days_seen").alias("most_days"),
    )
    role = (
        F.when(F.col("store_name") == F.col("proposed_name"), "current")
        .when(seen_once & (F.col("most_days") > 1), "stray")
        .otherwise("former")
    )
    joined = name_stats.join(canonical_names, "store_number")
    return joined.select(*name_stats.columns, role.alias("name_role"), "proposed_name")


def exclusion_impact(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Report the line count and sales matched by each exclusion rule.

    Lines from the same store with a null name are also dropped, and are reported separately.
    """
    name_totals = materialized(
        sales.groupBy(*STORE_AND_NAME)
        .agg(F.count("*").alias("lines"), total("sale_dollars").alias("sales"))
        .join(rules, "store_number", "left_semi")
    )
    matched = name_totals.toDF(*STORE_AND_NAME, "matched_lines", "matched_sales")
    null_name_totals = name_totals.filter(F.isnull("store_name")).drop("store_name")
    unnamed = null_name_totals.toDF("store_number", "unnamed_lines", "unnamed_sales")
    return (
        rules.select(*STORE_AND_NAME)
        .distinct()
        .join(matched, STORE_AND_NAME, "left")
        .join(unnamed, "store_number", "left")
        .fillna(0)
    )


def reconcile_stages(
    sales: DataFrame,
    stores: DataFrame,
    categories: DataFrame,
    rules: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Report lines, stores and sales by the pipeline stage that drops them or the split they reach.

    Date conditions are evaluated before the shuffle, so the lookup tables are joined to a few
    pre-aggregated rows per series instead of to every line.
    """
    date_outcome = (
        F.when(
            F.isnull("date") | F.isnull("store_number") | F.isnull("category_name"),
            "no_key",
        )
        .when(~settings.days.covers("date"), "other_year")
        .when(~settings.complete_weeks.covers("date"), "edge_week")
        .when(settings.training.covers("date"), "training")
        .otherwise("holdout")
    )
    aggregated = sales.groupBy(
        *STORE_AND_NAME, "category_name", date_outcome.alias("by_date")
    ).agg(F.count("*").alias("lines"), F.sum("sale_dollars").alias("sales"))
    in_scope_categories = categories.select(
        "category_name", F.lit(True).alias("in_scope")
    ).distinct()
    flagged = (
        flag_excluded(aggregated, rules)
        .join(stores.select("store_number", "is_modelled"), "store_number", "left")
        .join(in_scope_categories, "category_name", "left")
    )
    outcome = (
        F.when(F.col("by_date").isin("no_key", "other_year"), F.col("by_date"))
        .when(F.isnull("is_modelled"), "other_store")
        .when(F.isnull("in_scope"), "other_category")
        .when(F.col("is_excluded"), "excluded_name")
        .when(~F.col("is_modelled"), "not_modelled")
        .otherwise(F.col("by_date"))
    )
    return flagged.groupBy(outcome.alias("outcome")).agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("store_number").alias("store_count"),
        total("sales").alias("total_sales"),
    )
