"""Exploratory profiling jobs used to choose the years, stores and categories to model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profiles, rankings
from shelfcast.plans.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs


def preview_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return five invoice lines with all their columns."""
    return rankings.preview(Inputs(spark, source).invoice_lines)


def dataset_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the source in one row: dates, lines, stores, categories and revenue."""
    return profiles.profile_dataset(Inputs(spark, source).sales)


def approx_dataset_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of lines, stores, categories, series and series-days in one pass."""
    return profiles.approx_dataset_profile(Inputs(spark, source).invoice_lines)


def top_categories(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top categories by revenue in recent years."""
    sales = Inputs(spark, source).sales
    return rankings.top_categories(sales, settings.ranking_since, settings.ranking_size)


def top_stores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top stores by revenue in recent years, using raw store names."""
    sales = Inputs(spark, source).sales
    return rankings.top_stores(sales, settings.ranking_since, settings.ranking_size)


def top_stores_in_scope(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top stores by revenue for the configured years and categories."""
    run = Run(spark, source, settings)
    return rankings.top_stores_in_scope(
        run.inputs.sales, settings.days, run.categories(), settings.ranking_size
    )


def series_revenue_ranking(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all series by revenue into ABC tiers to identify those worth modelling."""
    return rankings.rank_series(Run(spark, source, settings).dated_lines())


def yearly_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report store count, trading days and revenue per in-scope category and year."""
    inputs = Inputs(spark, source)
    coverage = profiles.yearly_coverage(inputs.sales, inputs.category_scope)
    return rankings.sort_report(coverage, "category_name", "year")


def complete_year_window(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a training window per category: its longest run of complete trading years."""
    return profiles.find_complete_year_window(Inputs(spark, source).sales)


def approx_coverage_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write compact summaries per category and month, then roll them up to yearly coverage."""
    run = Run(spark, source, target=target)
    summaries = profiles.build_monthly_summaries(run.inputs.sales)
    stored_summaries = run.warehouse.table("monthly_summaries").replace(summaries)
    return profiles.coverage_from_summaries(stored_summaries)


def approx_order_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of line value per category and year."""
    return profiles.approx_order_quantiles(Inputs(spark, source).sales)
