"""Jobs that build the staged, daily and weekly tables, individually or as a resumable refresh."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.money import total
from shelfcast.operators import filters
from shelfcast.operators.features import (
    build_daily_panel,
    roll_up_daily_panel,
    build_weekly_panel,
)
from shelfcast.operators.panels import (
    preaggregate_sales,
    fill_between,
    period_totals,
    spread_series,
)
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, DAY, WEEKLY
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.sizing import tune_partitions_for_stage
from shelfcast.sources.warehouse import DatedTable

# Status prefix for a completed refresh; callers match on this exact text.
COMPLETION_MESSAGE = "build_model_input completed at"


class Stage(NamedTuple):
    """A refresh stage: its output table and that table's time and sales amount columns."""

    name: str
    table: str
    time: str
    dollars: str

    def stored_in(self, run: Run) -> DatedTable:
        return run.warehouse.dated(self.table, self.time)


SALES_STAGE = Stage("staged", "staged_sales", "date", "sale_dollars")
DAILY_STAGE = Stage("daily", "daily_features", DAILY.time, DAILY.value)
WEEKLY_STAGE = Stage("weekly", "weekly_features", WEEKLY.time, WEEKLY.value)


class StageResult(NamedTuple):
    """The result of a refresh stage: its action (``built`` or ``kept``) and its stored rows."""

    stage: Stage
    action: str
    rows: DataFrame

    def summary(self) -> DataFrame:
        return self.rows.agg(
            F.lit(self.stage.name).alias("stage"),
            F.lit(self.action).alias("action"),
            F.count("*").alias("row_count"),
            total(self.stage.dollars).alias("total_sales"),
        )


def stage_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the staged table with source lines for in-scope years, stores and categories."""
    run = Run(spark, source, settings, target)
    return SALES_STAGE.stored_in(run).replace(_build_staged_sales(run))


def daily_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the daily table with cleaned, gap-filled sales and calendar flags per series."""
    run = Run(spark, source, settings, target)
    daily_panel = _build_daily_features(run, run.cleaned_sums(settings.days))
    return DAILY_STAGE.stored_in(run).replace(daily_panel, ranged=True)


def weekly_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the weekly feature table used for training and scoring."""
    run = Run(spark, source, settings, target)
    return WEEKLY_STAGE.stored_in(run).replace(
        run.weekly_features(ranged=True), ranged=True
    )


def refresh_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the staged and daily tables; report row counts, sales totals and completion time."""
    staged, daily = refresh_tables(
        Run(spark, source, settings, target), through=DAILY_STAGE
    )
    status = f"{COMPLETION_MESSAGE} {datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}+00"
    metrics = [
        F.max(F.when(F.col("stage") == stage.name, F.col(column))).alias(
            f"{stage.name}_{label}"
        )
        for stage in (SALES_STAGE, DAILY_STAGE)
        for label, column in [("rows", "row_count"), ("sales", "total_sales")]
    ]
    return _summarize_stages([staged, daily]).agg(
        F.lit(status).alias("status"), *metrics
    )


def resume_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume the target's latest refresh, skipping completed stages; return one row per stage."""
    return _summarize_stages(
        refresh_tables(Run(spark, source, settings, target), resume=True)
    )


def refresh_tables(
    run: Run, through: Stage = WEEKLY_STAGE, resume: bool = False
) -> list[StageResult]:
    """Build and write the stages in order, each from the previous stage's stored output.

    Each refresh has a sequential ID, which a table records once its write completes. A resumed
    refresh reuses tables until it reaches one without the latest ID. It overwrites that table and
    all downstream ones, whether they are partially written or left from an earlier refresh.
    """
    started_ids = run.warehouse.root.marks("refresh")
    refresh_id = (
        started_ids[-1] if resume and started_ids else f"{len(started_ids) + 1:06d}"
    )
    run.warehouse.root.mark("refresh", refresh_id)

    ranged = {
        SALES_STAGE: False,
        DAILY_STAGE: True,
        WEEKLY_STAGE: run.warehouse.grain == "year",
    }
    builders = {
        SALES_STAGE: lambda _: _build_staged_sales(run),
        DAILY_STAGE: lambda staged: _build_daily_features(
            run, run.cleaned(preaggregate_sales(staged, DAY))
        ),
        WEEKLY_STAGE: lambda daily: roll_up_daily_panel(daily, ranged[WEEKLY_STAGE]),
    }
    results: list[StageResult] = []
    df, can_reuse = None, True
    for stage, build in builders.items():
        table = stage.stored_in(run)
        can_reuse = can_reuse and table.has_applied(refresh_id)
        df = (
            table.read()
            if can_reuse
            else table.replace(build(df), refresh_id, ranged[stage])
        )
        if can_reuse and stage is SALES_STAGE:
            tune_partitions_for_stage(df)
        results.append(StageResult(stage, "kept" if can_reuse else "built", df))
        if stage is through:
            break
    return results


def split_by_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label the weekly panel of all series ``train`` through the cutoff and ``holdout`` after."""
    run = Run(spark, source, settings)
    totals = spread_series(preaggregate_sales(run.series_lines(), WEEKLY.step), WEEKLY)
    panel = build_weekly_panel(totals, run.inputs.holiday_dates, settings).drop(
        "days_in_week"
    )
    holdout_span = settings.holdout.through(settings.weeks.last)
    return filters.label_split(panel, WEEKLY.time, settings.training, holdout_span)


def fill_active_span(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gap-fill each series only between its first and last sale dates, so closures add no zeros."""
    run = Run(spark, source, settings)
    totals = period_totals(run.dated_lines(), DAILY).withColumn(
        "line_date", F.col(DAILY.time)
    )
    return fill_between(
        filters.apply_canonical_names(totals, run.inputs.store_roster), DAILY
    ).select(
        DAILY.time,
        "store_number",
        "store_name",
        "category_name",
        DAILY.value,
        F.datediff(DAILY.time, "line_date").alias("days_since_line"),
    )


def _build_staged_sales(run: Run) -> DataFrame:
    return filters.stage_sales(
        run.inputs.sales, run.settings.days, run.stores(), run.categories()
    )


def _build_daily_features(run: Run, cleaned_totals: DataFrame) -> DataFrame:
    totals = spread_series(
        filters.apply_canonical_names(cleaned_totals, run.stores()), DAILY, ranged=True
    )
    return build_daily_panel(totals, run.inputs.holiday_dates, run.settings)


def _summarize_stages(results: Sequence[StageResult]) -> DataFrame:
    return reduce(DataFrame.unionByName, (result.summary() for result in results))
