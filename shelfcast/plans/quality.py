"""Data quality checks on sale lines, and audits of the scope filters and cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import audits
from shelfcast.operators.calendars import day_calendar
from shelfcast.operators.rankings import sort_report
from shelfcast.plans.run import Run
from shelfcast.series import SERIES_KEYS
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import replace_partitioned


def validate_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write valid lines and quarantine invalid ones; count both by load month and verdict.

    A single pass writes both ``checked_lines/kept=valid`` and ``checked_lines/kept=quarantine``.
    """
    run = Run(spark, source, target=target)
    status = F.when(F.col("verdict") == audits.VALID, "valid").otherwise("quarantine")
    labelled = audits.with_validation_verdict(run.inputs.invoice_lines).withColumn(
        "kept", status
    )
    output_path = (run.warehouse.root / "checked_lines").path
    replace_partitioned(labelled, output_path, partition_by=["kept"], cluster_by=())
    return audits.count_by_verdict(
        spark.read.schema(labelled.schema).parquet(output_path)
    )


def trading_calendar(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report calendar flags and sales volume for every day, and flag suspected missing loads."""
    run = Run(spark, source, settings)
    calendar = day_calendar(run.inputs.holiday_dates, settings.days, settings.paydays)
    return audits.audit_daily_volume(run.dated_lines(), calendar)


def arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Report ingestion lag, to help decide when a week can be closed and a model trained."""
    return audits.arrival_delays(Inputs(spark, source).invoice_lines)


def staging_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise staged lines by store, raw name and category to find renames and spurious names."""
    run = Run(spark, source, settings)
    audit = run.in_scope(audits.staging_audit(run.dated_lines()))
    return sort_report(audit, *SERIES_KEYS, "store_name")


def store_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Classify each store's names as current, former or spurious, as input for the store roster."""
    return audits.store_name_history(Inputs(spark, source).sales)


def exclusion_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the lines and revenue each name exclusion removes, including rules with no matches."""
    run = Run(spark, source, settings)
    return audits.exclusion_impact(run.dated_lines(), run.inputs.name_exclusions)


def reconcile_stages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile line counts and sales totals between the source and the modelling datasets."""
    run = Run(spark, source, settings)
    return audits.reconcile_stages(
        run.inputs.sales,
        run.stores(),
        run.categories(),
        run.inputs.name_exclusions,
        settings,
    )
