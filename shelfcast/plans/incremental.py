"""Incremental table updates for late-arriving lines, corrections and new forecast runs.

Each job performs an initial load and then applies changes with the public function below it.
Scheduled tasks call that function directly on an existing table.
"""

from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp_to_date
from shelfcast.functions.money import MONEY_TYPE, coalesce_zero
from shelfcast.operators import corrections
from shelfcast.operators.forecasts import (
    FORECAST_KEY,
    current_forecasts,
    with_forecast_date,
)
from shelfcast.operators.panels import aggregate_daily, period_totals
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, WEEKLY, year_span
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder, materialized, temporary
from shelfcast.sources.tables import replace_table
from shelfcast.sources.warehouse import DatedTable


def merge_late_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write daily totals for lines loaded before the last year, then merge each later load year.

    The last batch is submitted twice to simulate a scheduler retry after a lost acknowledgement.
    """
    run = Run(spark, source, settings, target)
    lines = run.inputs.invoice_lines
    table = run.warehouse.updated("daily_totals", DAILY.time)
    is_incremental = _loaded_since(settings.last_year)
    table.replace(_aggregate_daily_with_load_stats(lines.filter(~is_incremental)))
    load_years = sorted(
        lines.filter(is_incremental).select(F.year("loaded_at")).distinct().collect()
    )
    for (year,) in load_years + load_years[-1:]:
        batch = lines.filter(_loaded_since(year) & ~_loaded_since(year + 1))
        merge_lines(table, f"loaded in {year}", batch)
    return table.read()


def merge_lines(table: DatedTable, batch: str, lines: DataFrame) -> None:
    """Aggregate a named batch of lines by sale date and add it to the stored daily totals."""
    merge_totals = partial(
        corrections.add_up, keys=DAILY.grain, latest=["last_loaded_at"]
    )
    table.upsert(batch, _aggregate_daily_with_load_stats(lines), merge_totals)


def apply_line_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the sale lines table, then merge inserts, updates and deletes into it."""
    run = Run(spark, source, settings, target)
    table = run.warehouse.updated("sale_lines", "date")
    table.replace(corrections.to_correctable_lines(run.inputs.invoice_lines))
    merge_corrections(table, "corrections", run.inputs.line_corrections)
    return table.read()


def merge_corrections(table: DatedTable, batch: str, changes: DataFrame) -> None:
    """Apply a named batch of corrections, rewriting only the affected partitions.

    A ledger records the timestamp and ID of every applied change, including deletes, so batches
    can arrive out of order: a change older than one already applied to the same line is skipped.
    """
    if table.has_applied(batch):
        return
    spark = table.folder.spark
    ledger = table.folder / "_corrections/rows"
    ledger.create()
    applied = spark.read.schema(
        changes.select(*corrections.VERSION_COLUMNS).schema
    ).parquet(ledger.path)
    with temporary(
        corrections.drop_superseded_corrections(changes, applied), spark
    ) as latest_changes:
        # Write the ledger entry first. If the batch then fails, its own entry won't block a retry.
        ledger_entry = ledger / f"batch=x{sha256(batch.encode()).hexdigest()}"
        replace_table(
            latest_changes.select(*corrections.VERSION_COLUMNS), ledger_entry.path
        )
        periods = table.periods_of(corrections.get_replacement_lines(latest_changes))
        # Partitions that receive lines are rewritten anyway, so scan only the remaining ones.
        other_lines = table.read(table.periods() - periods)
        periods |= table.periods_of(
            corrections.replaced_lines(other_lines, latest_changes)
        )
        table.rewrite(
            batch,
            periods,
            lambda lines: corrections.apply_corrections(lines, latest_changes),
        )


def restate_weekly_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write weekly totals, apply the correction deltas and return the restated weeks."""
    run = Run(spark, source, settings, target)
    lines = run.inputs.invoice_lines
    table = run.warehouse.updated("weekly_totals", WEEKLY.time)
    original_totals = table.replace(period_totals(lines, WEEKLY))
    delta_spec = WEEKLY.of("sales_change")
    deltas = corrections.compute_correction_deltas(
        lines, _materialize_corrections(run), delta_spec
    )
    old_sales = coalesce_zero(WEEKLY.value)
    restated = run.warehouse.table("restated_weeks").replace(
        deltas.join(original_totals, WEEKLY.grain, "left").select(
            WEEKLY.time,
            *WEEKLY.keys,
            old_sales.alias("old_sales"),
            (old_sales + F.col(delta_spec.value)).cast(MONEY_TYPE).alias("new_sales"),
            delta_spec.value,
        )
    )
    adjustments = restated.select(
        *WEEKLY.grain, F.col(delta_spec.value).alias(WEEKLY.value)
    )
    table.upsert(
        "corrections", adjustments, partial(corrections.add_up, keys=WEEKLY.grain)
    )
    return restated


def backfill_year(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    year: int = 2023,
) -> DataFrame:
    """Write daily totals, then backfill one year from the corrected lines."""
    run = Run(spark, source, settings, target)
    lines = corrections.to_correctable_lines(run.inputs.invoice_lines)
    corrected = corrections.apply_corrections(lines, _materialize_corrections(run))
    aggregate_lines = partial(period_totals, spec=DAILY, line_count=F.count("*"))
    table = run.warehouse.dated("daily_sales", DAILY.time)
    table.replace(aggregate_lines(lines))
    table.replace_span(
        f"backfill of {year}", aggregate_lines(corrected), year_span(year, year)
    )
    return table.read()


def upsert_forecast_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the logged runs in order into a table of the latest forecast per series and date.

    The log is read once and staged with one partition per issue date. Runs issued on the same day
    are merged as one batch, so there is at most one merge per day.
    """
    run = Run(spark, source, settings, target)
    forecast_log = with_forecast_date(run.inputs.forecast_log)
    table = run.warehouse.updated("current_forecasts", "forecast_date")
    staging = DatedTable(Folder.scratch(spark) / "runs", "issued_at", "day")
    batch_id_expr = F.concat_ws(
        " ", F.count("*"), F.lit("rows issued by"), F.max("issued_at")
    )
    batches = (
        staging.replace(forecast_log)
        .groupBy(timestamp_to_date("issued_at"))
        .agg(batch_id_expr)
    )
    for issue_date, batch_id in sorted(batches.collect()):
        table.upsert(
            batch_id, staging.read([staging.period_of(issue_date)]), current_forecasts
        )
    current = table.read() if table.exists() else table.replace(forecast_log)
    return current.select(
        *FORECAST_KEY, "forecast_value", "standard_error", "issued_at"
    )


def _materialize_corrections(run: Run) -> DataFrame:
    """Materialize the latest corrections so Spark knows their size and can split a skewed join."""
    return materialized(corrections.get_latest_corrections(run.inputs.line_corrections))


def _loaded_since(year: int) -> Column:
    return F.col("loaded_at") >= F.lit(date(year, 1, 1)).cast("timestamp_ntz")


def _aggregate_daily_with_load_stats(lines: DataFrame) -> DataFrame:
    return aggregate_daily(
        lines, line_count=F.count("*"), last_loaded_at=F.max("loaded_at")
    )
