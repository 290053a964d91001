"""Streaming forecast jobs: prediction interval alerts and incremental exponential smoothing."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.dates import periods_between, get_week_start
from shelfcast.functions.metrics import get_bound_column_names
from shelfcast.functions.money import MONEY_TYPE, coalesce_zero, total
from shelfcast.operators.corrections import add_up
from shelfcast.operators.filters import filter_not_null
from shelfcast.operators.forecasts import current_forecasts, add_prediction_intervals
from shelfcast.operators.panels import period_totals
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, SERIES_KEYS, WEEK, WEEKLY
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.schemas import SERIES
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.landing import replay
from shelfcast.streaming.state import Snapshot, for_each_batch

AMOUNT_COLUMNS = (*DAILY.grain, "sale_dollars")
ACTUAL_TOTAL_SCHEMA = {WEEKLY.time: "date", **SERIES, "actual_sales": MONEY_TYPE}

SMOOTHED_FORECAST_SCHEMA = {
    **SERIES,
    "weeks_seen": "bigint",
    "forecast_date": "date",
    "forecast_value": "double",
}
SMOOTHING_STATE_SCHEMA = {
    "first_week": "date",
    "first_sales": MONEY_TYPE,
    "as_of": "date",
    "faded": "double",
}


def stream_forecast_breaches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table of forecast weeks whose running sales are outside the prediction interval."""
    run = Run(spark, source, settings, target)
    warehouse = run.warehouse.within("stream_forecast_breaches")
    monitor = IntervalBreachMonitor(warehouse, run.inputs.forecast_log, settings.level)
    replay(run.inputs.invoice_lines, AMOUNT_COLUMNS, warehouse.root, monitor.writer)
    return monitor.alerts.read()


class IntervalBreachMonitor:
    """Raises, updates or clears the alert for each week whose running total changes.

    Intervals come from the forecasts that are current at initialization. Totals are stored for all
    weeks, so a monitor restarted on the same ``warehouse`` also applies newer forecasts to earlier
    sales.
    """

    def __init__(
        self, warehouse: Warehouse, forecast_log: DataFrame, level: float
    ) -> None:
        self.bounds = get_bound_column_names(level)
        self.totals = warehouse.updated("totals", WEEKLY.time).declared(
            ACTUAL_TOTAL_SCHEMA
        )
        self.intervals = warehouse.updated("intervals", WEEKLY.time)
        self.alerts = warehouse.updated("alerts", WEEKLY.time)

        forecasts_df = current_forecasts(forecast_log).withColumnRenamed(
            "forecast_date", WEEKLY.time
        )
        valid_df = forecasts_df.filter(
            (F.weekday(WEEKLY.time) == 0) & (F.col("standard_error") >= 0)
        )
        intervals_df = add_prediction_intervals(valid_df, level).select(
            *WEEKLY.grain, *self.bounds
        )
        self.watched = self.intervals.periods_of(self.intervals.replace(intervals_df))
        self.alerts.replace(self._breaches(self.watched))

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(lines, self.totals.folder, self._update)

    def _update(self, lines: DataFrame, batch: int) -> None:
        weekly_df = period_totals(lines, WEEKLY.of("actual_sales"))
        self.totals.upsert(
            f"batch {batch}", weekly_df, partial(add_up, keys=WEEKLY.grain)
        )
        if affected_periods := self.watched & self.totals.periods_of(weekly_df):
            self.alerts.rewrite(
                f"batch {batch}",
                affected_periods,
                lambda _: self._breaches(affected_periods),
            )

    def _breaches(self, periods: Collection[int]) -> DataFrame:
        weekly_df = self.intervals.read(periods).join(
            self.totals.read(periods), WEEKLY.grain, "left"
        )
        actual, (lower, upper) = coalesce_zero("actual_sales"), map(F.col, self.bounds)
        direction = F.when(actual < lower, "below").when(actual > upper, "above")
        alert_columns = (
            actual.alias("actual_sales"),
            lower,
            upper,
            direction.alias("breach"),
        )
        return weekly_df.filter(direction.isNotNull()).select(
            WEEKLY.time, *SERIES_KEYS, *alert_columns
        )


def stream_smoothed_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain a next-week forecast per series using exponential smoothing, without refitting."""
    run = Run(spark, source, target=target)
    job_dir = run.warehouse.root / "stream_smoothed_forecast"
    table = Snapshot(
        job_dir / "forecasts", SMOOTHED_FORECAST_SCHEMA | SMOOTHING_STATE_SCHEMA
    )
    replay(
        run.inputs.invoice_lines,
        AMOUNT_COLUMNS,
        job_dir,
        partial(keep_smoothed, table=table),
    )
    return table.read().select(*SMOOTHED_FORECAST_SCHEMA)


def keep_smoothed(
    lines: DataFrame, table: Snapshot, alpha: float = 0.2
) -> DataStreamWriter:
    """Merge each batch into one state row per series, regardless of which weeks it covers.

    The smoothed level is linear in weekly sales: each week contributes ``alpha`` times its sales,
    decayed by age, and the first week also gets the remaining weight. Late lines therefore need no
    special handling, and each series only has to store the decayed sum and its first week.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        week = F.col(WEEKLY.time)
        sales = F.col(WEEKLY.value)
        updates_df = period_totals(batch_df, WEEKLY).withColumns(
            {
                "first_week": week,
                "first_sales": sales,
                "as_of": week,
                "faded": alpha * sales,
            }
        )
        state_columns = [*SERIES_KEYS, *SMOOTHING_STATE_SCHEMA]
        state_df = table.read(batch).select(state_columns)
        weeks_df = filter_not_null(batch_df, *SERIES_KEYS).select(
            get_week_start("date")
        )
        as_of = state_df.select("as_of").union(weeks_df).agg(F.max("as_of")).first()[0]
        if as_of is not None:
            table.save(
                batch,
                _apply_exponential_smoothing(
                    state_df.union(updates_df.select(state_columns)),
                    F.lit(as_of),
                    alpha,
                ),
            )

    return for_each_batch(lines, table.folder, process_batch)


def _apply_exponential_smoothing(
    partial_states_df: DataFrame, as_of: Column, alpha: float
) -> DataFrame:
    is_first_week = F.col("first_week") == F.min("first_week").over(
        Window.partitionBy(*SERIES_KEYS)
    )
    state_df = (
        partial_states_df.withColumn(
            "first_sales", F.when(is_first_week, F.col("first_sales"))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("first_week").alias("first_week"),
            total("first_sales").alias("first_sales"),
            F.sum(
                F.col("faded") * (1 - alpha) ** periods_between("as_of", as_of)
            ).alias("faded"),
        )
    )
    weeks_seen = (periods_between("first_week", as_of) + 1).cast("bigint")
    return state_df.withColumns(
        {
            "as_of": as_of,
            "weeks_seen": weeks_seen,
            "forecast_date": F.date_add(as_of, WEEK),
            "forecast_value": F.col("faded")
            + F.col("first_sales") * (1 - alpha) ** weeks_seen,
        }
    )
