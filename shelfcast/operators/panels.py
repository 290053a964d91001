"""Aggregation of sales line items into panels: tables with one row per series and period.

Line items are always aggregated to periods first, with partial aggregation before the shuffle.
Each series then has at most one row per period, which removes skew from high-volume series and
bounds the size of per-series windows by the number of periods.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import get_period_starts, get_week_start
from shelfcast.functions.money import total
from shelfcast.operators.filters import filter_not_null
from shelfcast.series import DAILY, DAY, WEEK, WEEKLY, SeriesSpec, Span
from shelfcast.sources.schemas import SALE
from shelfcast.sources.sizing import SERIES_TASKS_KEY

# Panels are sorted before writing, and a daily panel has seven times the rows of a weekly one.
# Each extra task writes more files, so this factor only partly compensates for the difference.
STORED_DAILY_SPLIT_FACTOR = 4


def _period(step: int) -> Column:
    return {DAY: F.col("date"), WEEK: get_week_start("date")}[step]


def preaggregate_sales(sales: DataFrame, step: int) -> DataFrame:
    """Aggregate line items to one row per store, raw name, category and day or week.

    Join store and name lookup tables to this result instead of the raw line items. If a lookup is
    too large to broadcast, the join then shuffles aggregates, avoiding skew from busy stores.
    """
    group_cols = ["store_number", "store_name", "category_name"]
    measures = ["bottles_sold", "sale_dollars", "volume_sold_liters"]
    aggregates = {name: F.sum(name).cast(SALE[name]) for name in measures}
    grouped = sales.groupBy(*group_cols, _period(step).alias("_period"))
    return grouped.agg(F.min("date").alias("date"), *alias_columns(aggregates)).drop(
        "_period"
    )


def period_totals(
    sales: DataFrame,
    spec: SeriesSpec,
    span: Span | None = None,
    labels: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate revenue and any extra measures per series and day or week (starting Monday).

    Periods without line items are omitted, and rows with a null date or key are dropped.
    ``labels`` are pass-through columns that must have one value, possibly null, per series.
    """
    valid_sales = filter_not_null(sales, "date", *spec.keys)
    if span:
        valid_sales = valid_sales.filter(span.covers("date"))
    aggregates = {spec.value: total("sale_dollars")} | measures
    grouped = valid_sales.groupBy(
        _period(spec.step).alias(spec.time), *spec.keys, *labels
    )
    return grouped.agg(*alias_columns(aggregates))


def aggregate_daily(
    sales: DataFrame, labels: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Sum dollars, bottles and litres per series and day, omitting days without line items."""
    return period_totals(
        sales,
        DAILY,
        labels=labels,
        daily_bottles=F.coalesce(F.sum("bottles_sold"), F.lit(0)),
        daily_liters=total("volume_sold_liters"),
        **measures,
    )


def weekly_totals(
    daily: DataFrame,
    keys: Sequence[str],
    sum_cols: Mapping[str, str],
    flag_cols: Mapping[str, str],
) -> DataFrame:
    """Aggregate a gap-filled daily panel to weeks starting on Monday.

    ``sum_cols`` and ``flag_cols`` map weekly column names to daily ones. A weekly flag is set if it
    is set on any day. ``days_in_week`` is below 7 for partial weeks at either end.
    """
    return daily.groupBy(get_week_start(DAILY.time).alias(WEEKLY.time), *keys).agg(
        *(
            total(daily_col).alias(weekly_col)
            for weekly_col, daily_col in sum_cols.items()
        ),
        *(
            F.max(daily_col).alias(weekly_col)
            for weekly_col, daily_col in flag_cols.items()
        ),
        F.count("*").alias("days_in_week"),
    )


def distinct_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations, excluding any that contain a null."""
    return filter_not_null(rows, *keys).select(*keys).distinct()


def build_series_grid(series: DataFrame, time_col: str, span: Span) -> DataFrame:
    """Explode each series into one row per period, without a join or shuffle."""
    return series.select(F.explode(get_period_starts(span)).alias(time_col), "*")


def spread_series(rows: DataFrame, spec: SeriesSpec, ranged: bool = False) -> DataFrame:
    """Repartition by series key, with at least one partition per core and more for larger inputs.

    The partition count is explicit because gap filling and fitting cost far more than the input
    size suggests, and adaptive query execution would coalesce partitions by size. ``ranged`` uses
    range partitioning, so that the gap-filled panel can be written without another shuffle.
    """
    spark = rows.sparkSession
    conf_keys = ["spark.sql.shuffle.partitions", SERIES_TASKS_KEY]
    shuffle_partitions, required_partitions = (
        int(spark.conf.get(key, None) or 0) for key in conf_keys
    )
    if ranged and spec.step == DAY:
        required_partitions *= STORED_DAILY_SPLIT_FACTOR
    repartition = rows.repartitionByRange if ranged else rows.repartition
    return repartition(
        max(
            shuffle_partitions,
            required_partitions,
            spark.sparkContext.defaultParallelism,
        ),
        *spec.keys,
    )


def fill_gaps(
    totals: DataFrame,
    spec: SeriesSpec,
    span: Span,
    measures: Sequence[str] | None = None,
    spread: bool = True,
) -> DataFrame:
    """Zero-fill the missing periods in ``span`` for each series with at least one row in it."""
    totals_in_span = totals.filter(span.covers(spec.time))
    return fill_between(totals_in_span, spec, span.first, span.last, measures, spread)


def fill_between(
    totals: DataFrame,
    spec: SeriesSpec,
    first: date | Column | None = None,
    last: date | Column | None = None,
    measures: Sequence[str] | None = None,
    spread: bool = True,
) -> DataFrame:
    """Gap-fill each series from ``first`` to ``last``, by default its own first and last period.

    Each row is exploded into the missing periods up to the next row, so the filled panel needs no
    shuffle or join and stays partitioned by series. ``measures`` (default: the value column) are 0
    in generated rows; other columns are copied from the source row. Pass ``spread=False`` if the
    input is already partitioned by :func:`spread_series`.
    """
    period, step = F.col(spec.time), F.lit(spec.step)
    days_to_first = F.lit(0) if first is None else F.datediff(F.lit(first), period)
    days_to_last = F.lit(0) if last is None else F.datediff(F.lit(last), period)
    days_to_next = F.datediff(F.lead(period).over(spec.ordered), period)
    with_offset_bounds = (spread_series(totals, spec) if spread else totals).select(
        "*",
        F.when(F.row_number().over(spec.ordered) == 1, days_to_first)
        .otherwise(0)
        .alias("_from"),
        F.coalesce(days_to_next - step, days_to_last).alias("_to"),
    )
    exploded = with_offset_bounds.select(
        "*", F.explode(F.sequence("_from", "_to", step)).alias("_offset")
    )

    dtypes = dict(totals.dtypes)
    filled_measures = {
        name: F.coalesce(
            F.when(F.col("_offset") == 0, F.col(name)), F.lit(0).cast(dtypes[name])
        )
        for name in measures or [spec.value]
    }
    return exploded.withColumns(
        {spec.time: F.date_add(period, "_offset"), **filled_measures}
    ).select(*dtypes)


def build_dense_panel(sales: DataFrame, spec: SeriesSpec, span: Span) -> DataFrame:
    """Build a gap-filled panel over ``span`` for all series, even those with no sales in the span.

    Line items outside the span count as zero sales on its first day, which retains their series.
    """
    in_span = span.covers("date")
    adjusted_sales = filter_not_null(sales, "date").withColumns(
        {
            "date": F.when(in_span, F.col("date")).otherwise(F.lit(span.first)),
            "sale_dollars": F.when(in_span, F.col("sale_dollars")),
        }
    )
    return fill_between(
        period_totals(adjusted_sales, spec), spec, span.first, span.last
    )


def filter_series_started_by(
    totals: DataFrame, spec: SeriesSpec, cutoff: date
) -> DataFrame:
    """Keep all rows of the series whose first period is on or before ``cutoff``."""
    with_first_period = spread_series(totals, spec).withColumn(
        "_first", F.min(spec.time).over(spec.whole)
    )
    return with_first_period.filter(F.col("_first") <= cutoff).drop("_first")


def build_cutoff_panel(
    totals: DataFrame, spec: SeriesSpec, first: date, cutoffs: Sequence[date]
) -> tuple[DataFrame, SeriesSpec]:
    """Return a panel of each series' gap-filled history as of each cutoff, and the panel's spec.

    ``cutoff_week`` is added to the series keys, so fitting the panel once refits at every cutoff.
    A series is included only for cutoffs on or after its first row.
    """
    cutoff = F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff_week")
    history = totals.select("*", cutoff).filter(
        F.col(spec.time).between(first, F.col("cutoff_week"))
    )
    cutoff_spec = spec.split_by("cutoff_week")
    return fill_between(history, cutoff_spec, first, F.col("cutoff_week")), cutoff_spec


def pack_series(panel: DataFrame, spec: SeriesSpec, **columns: Column) -> DataFrame:
    """Pack each series into one row with ``last_period`` and arrays of ``periods`` and columns."""
    columns = {"periods": F.col(spec.time)} | columns
    sorted_rows = F.sort_array(F.collect_list(F.struct(*alias_columns(columns)))).alias(
        "rows"
    )
    packed = panel.groupBy(*spec.keys).agg(
        F.max(spec.time).alias("last_period"), sorted_rows
    )
    return packed.select(
        *spec.keys, "last_period", *(f"rows.{name}" for name in columns)
    )


def pack_values(panel: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Pack each series into one row, with its values in ``y`` as an array of doubles."""
    return pack_series(panel, spec, y=F.col(spec.value).cast("double"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
