"""Sparsity and regularity diagnostics that determine how each series can be modelled.

These functions work on sparse data: missing periods are counted without generating rows for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import periods_between, get_week_start
from shelfcast.functions.money import to_cents, total
from shelfcast.operators.panels import period_totals, spread_series
from shelfcast.series import (
    DAILY,
    WEEK,
    WEEKLY,
    WEEKS_PER_QUARTER,
    WEEKS_PER_YEAR,
    SeriesSpec,
    Span,
    monday_of,
)

# Syntetos-Boylan cutoffs for average demand interval (ADI) and squared coefficient of variation.
FREQUENT_BELOW, STEADY_BELOW = 1.32, 0.49


def check_frequency(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Check each series for one row per Monday, reporting duplicates, off-grid dates and gaps."""
    date_counts = df.groupBy(*keys, time).agg(F.count("*").alias("rows"))
    window = Window.partitionBy(*keys).orderBy(time)
    prev_date = F.lag(time).over(window)
    gaps = date_counts.select(
        "*",
        F.datediff(time, prev_date).alias("gap"),
        (periods_between(get_week_start(prev_date), get_week_start(time)) - 1).alias(
            "skipped"
        ),
    )
    report = gaps.groupBy(*keys).agg(
        F.count("*").alias("observed_dates"),
        F.sum(F.col("rows") - 1).alias("duplicate_rows"),
        F.count_if(F.weekday(time) != 0).alias("off_grid_dates"),
        F.sum(F.greatest("skipped", F.lit(0))).alias("missing_weeks"),
        F.max("gap").alias("longest_gap_days"),
        F.mode("gap", deterministic=True).alias("usual_gap_days"),
    )
    violation_count = (
        F.col("duplicate_rows") + F.col("off_grid_dates") + F.col("missing_weeks")
    )
    return report.withColumn("is_regular", violation_count == 0)


def sparsity_audit(daily: DataFrame, spec: SeriesSpec, days: Span) -> DataFrame:
    """Report date range, revenue and zero-sales days per series, as if gap-filled over ``days``."""
    return (
        daily.filter(days.covers(spec.time))
        .groupBy(*spec.keys)
        .agg(
            F.lit(len(days)).cast("bigint").alias("total_rows"),
            F.lit(days.first).alias("earliest"),
            F.lit(days.last).alias("latest"),
            total(spec.value).alias("total_sales"),
            (len(days) - F.count_if(F.col(spec.value) != 0)).alias("zero_sales_days"),
        )
    )


def grain_sparsity(sales: DataFrame, days: Span) -> DataFrame:
    """Compute each series' share of periods with zero net sales at day, week and month grain."""
    grains = {
        "day": (F.col("date"), len(days)),
        "week": (get_week_start("date"), len({monday_of(day) for day in days})),
        "month": (F.trunc("date", "month"), len({day.replace(day=1) for day in days})),
    }
    grain_structs = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                period.alias("period"),
                F.lit(period_count).cast("bigint").alias("periods"),
            )
            for grain, (period, period_count) in grains.items()
        )
    )
    period_sales = (
        period_totals(sales, DAILY, days)
        .transform(spread_series, DAILY)
        .select("*", F.inline(grain_structs))
        .groupBy(*DAILY.keys, "grain", "periods", "period")
        .agg(F.sum(DAILY.value).alias("sales"))
    )
    report = period_sales.groupBy(*DAILY.keys, "grain", "periods").agg(
        (F.col("periods") - F.count_if(F.col("sales") != 0)).alias("zero_periods"),
        F.count_if(F.col("sales") < 0).alias("negative_periods"),
    )
    return report.withColumn("zero_share", F.col("zero_periods") / F.col("periods"))


def demand_pattern_classes(totals: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Classify each series by demand frequency and demand size variability.

    ``smooth`` and ``erratic`` series have demand in most periods and suit ARIMA; ``intermittent``
    and ``lumpy`` series do not. ``erratic`` and ``lumpy`` series have highly variable demand sizes.
    """
    has_demand = F.col(spec.value) > 0
    size = F.when(has_demand, to_cents(spec.value))
    period = F.when(has_demand, F.col(spec.time))
    demand_count = F.count(size)
    squared_sum = F.sum(size) * F.sum(size)
    mean_interval = periods_between(F.min(period), F.max(period), spec.step) / (
        demand_count - 1
    )
    cv_squared = (demand_count * F.sum(size * size) - squared_sum) / squared_sum
    stats = totals.groupBy(*spec.keys).agg(
        demand_count.alias("demand_weeks"),
        F.when(demand_count > 1, mean_interval).alias("mean_interval"),
        F.when(demand_count > 1, F.greatest(cv_squared, F.lit(0.0))).alias(
            "cv_squared"
        ),
    )
    is_frequent = F.col("mean_interval") < FREQUENT_BELOW
    is_steady = F.col("cv_squared") < STEADY_BELOW
    demand_class = (
        F.when(F.col("demand_weeks") < 2, "too_few")
        .when(is_frequent & is_steady, "smooth")
        .when(is_frequent, "erratic")
        .when(is_steady, "intermittent")
        .otherwise("lumpy")
    )
    return stats.withColumn("demand_class", demand_class)


def filter_seasonally_active_series(
    totals: DataFrame, spec: SeriesSpec, weeks: Span
) -> DataFrame:
    """Return keys of series with frequent demand in any quarter of the last year of ``weeks``."""
    weeks_ago = periods_between(spec.time, F.lit(weeks.last))
    recent_sales = totals.filter(
        (F.col(spec.value) > 0) & weeks_ago.between(0, WEEKS_PER_YEAR - 1)
    )
    quarter_counts = recent_sales.groupBy(
        *spec.keys, F.floor(weeks_ago / WEEKS_PER_QUARTER)
    ).count()
    active_quarters = quarter_counts.filter(
        F.col("count") * FREQUENT_BELOW > WEEKS_PER_QUARTER
    )
    return active_quarters.select(*spec.keys).distinct()


def bulk_order_stores(
    sales: DataFrame, min_weeks: int = 26, min_share: float = 0.5
) -> DataFrame:
    """Flag stores whose top N weekly orders account for at least ``min_share`` of their sales.

    N is one for every ten weeks of the store's trading span, which must be at least ``min_weeks``.
    """
    spec = SeriesSpec(("store_number",), WEEKLY.time, "order", WEEK)
    orders = period_totals(sales, spec).filter(F.col("order") > 0)
    rank_window = Window.partitionBy("store_number").orderBy(F.desc("order"))
    store_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_weeks = (
        periods_between(
            F.min(spec.time).over(store_window), F.max(spec.time).over(store_window)
        )
        + 1
    )
    ranked = orders.withColumns(
        {
            "span_weeks": span_weeks.cast("bigint"),
            "place": F.row_number().over(rank_window),
        }
    )
    is_top = F.col("place") <= F.ceil(F.col("span_weeks") / 10)
    report = ranked.groupBy("store_number").agg(
        F.count("*").alias("order_weeks"),
        F.max("span_weeks").alias("span_weeks"),
        F.median("order").alias("median_order"),
        (F.sum(F.when(is_top, to_cents("order"))) / F.sum(to_cents("order"))).alias(
            "top_share"
        ),
    )
    is_bulk = (F.col("span_weeks") >= min_weeks) & (F.col("top_share") >= min_share)
    return report.withColumn("is_bulk", is_bulk)


def zero_sales_runs(
    totals: DataFrame, spec: SeriesSpec, span: Span, min_length: int = 8
) -> DataFrame:
    """Find runs of at least ``min_length`` periods with zero net sales, by position in ``span``.

    A run is either the gap before a period with sales or the trailing gap to the end of the span,
    which is emitted from the series' last row.
    """
    time = F.col(spec.time)
    has_sales = F.col(spec.value) != 0

    def build_run_bounds(frame_end: int, run_end: Column) -> Column:
        frame = spec.ordered.rowsBetween(Window.unboundedPreceding, frame_end)
        after_last_sale = F.date_add(
            F.max(F.when(has_sales, time)).over(frame), spec.step
        )
        run_start = F.coalesce(after_last_sale, F.lit(span.first))
        return F.struct(run_start.alias("first_week"), run_end.alias("last_week"))

    is_last_row = F.lead(time).over(spec.ordered).isNull()
    preceding_run = F.when(has_sales, build_run_bounds(-1, F.date_sub(time, spec.step)))
    trailing_run = F.when(
        is_last_row, build_run_bounds(Window.currentRow, F.lit(span.last))
    )
    runs = (
        totals.filter(span.covers(time))
        .withColumn("runs", F.array(preceding_run, trailing_run))
        .select(*spec.keys, F.inline("runs"))
    )
    is_leading = F.col("first_week") == span.first
    is_trailing = F.col("last_week") == span.last
    run_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return runs.withColumns(
        {
            "zero_weeks": periods_between("first_week", "last_week", spec.step) + 1,
            "run_kind": run_kind.otherwise("inner"),
        }
    ).filter(F.col("zero_weeks") >= min_length)


def calendar_lift(
    sales: DataFrame, calendar: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Compute mean daily sales on flagged and unflagged days, and the lift, per series and flag."""
    amount = F.col("sale_dollars")
    flagged_sums = F.array(*(total(F.when(F.col(flag) == 1, amount)) for flag in flags))
    series_totals = (
        sales.join(F.broadcast(calendar), "date")
        .groupBy(*DAILY.keys)
        .agg(total(amount).alias("all_sales"), flagged_sums.alias("flagged_sales"))
    )
    flagged_day_counts = F.array(*map(F.sum, flags)).alias("flagged")
    day_counts = calendar.agg(F.struct(F.count("*").alias("all"), flagged_day_counts))
    flag_structs = F.arrays_zip(
        F.lit(list(flags)).alias("flag_name"),
        F.col("days.flagged").alias("flagged_days"),
        F.col("flagged_sales").alias("flagged"),
    )
    flag_totals = series_totals.withColumn("days", day_counts.scalar()).select(
        "*", F.inline(flag_structs)
    )
    avg_flagged = F.try_divide(F.col("flagged").cast("double"), "flagged_days")
    avg_other = F.try_divide(
        (F.col("all_sales") - F.col("flagged")).cast("double"),
        F.col("days.all") - F.col("flagged_days"),
    )
    return flag_totals.select(
        *DAILY.keys,
        "flag_name",
        "flagged_days",
        avg_flagged.alias("avg_flagged"),
        avg_other.alias("avg_other"),
        F.try_divide(avg_flagged, avg_other).alias("lift"),
    )
