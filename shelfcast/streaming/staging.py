"""Stage and clean incoming lines, and ingest export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators import filters
from shelfcast.plans.run import Run
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import exports
from shelfcast.sources.folders import Folder, temporary
from shelfcast.sources.schemas import SALE
from shelfcast.streaming.landing import catch_up, replay
from shelfcast.streaming.state import BatchLog, for_each_batch


def stream_stage_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean incoming in-scope lines, apply canonical store names, and append them to a table."""
    run = Run(spark, source, settings, target)
    job_dir = run.warehouse.root / "stream_stage_sales"
    table = BatchLog(job_dir / "cleaned_sales", SALE)
    replay(
        run.inputs.invoice_lines,
        SALE,
        job_dir,
        lambda lines: stage_lines(lines, run, table),
    )
    return table.read()


def stage_lines(lines: DataFrame, run: Run, table: BatchLog) -> DataStreamWriter:
    """Apply the batch pipeline's filters to a stream and append the result to ``table``."""
    allowed_values = {"category_name": run.categories()}
    filtered_df = filters.filter_allowed_values(
        lines.filter(run.settings.days.covers("date")), allowed_values
    )
    cleaned_df = filters.apply_canonical_names(
        run.cleaned(filtered_df), run.stores(), listed_only=True
    )
    return for_each_batch(
        cleaned_df, table.folder, lambda batch_df, batch: table.append(batch, batch_df)
    )


def ingest_export_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write new export rows to files and load them twice, since reloading must be idempotent."""
    run = Run(spark, source, target=target)
    job_dir = run.warehouse.root / "exports"
    inbox = job_dir / "inbox"
    exports.deliver_exports(run.inputs.export_rows, inbox)
    load_exports(inbox, job_dir)
    return load_exports(inbox, job_dir)


def load_exports(inbox: Folder, home: Folder, line_break: str = "\n") -> DataFrame:
    """Load new files from ``inbox`` into the sales and quarantine tables under ``home``.

    Returns all records from both tables, distinguished by the ``is_good`` flag.
    """
    sales = BatchLog(home / "sales", {"file_name": "string", **SALE})
    quarantine = BatchLog(
        home / "quarantine", {"file_name": "string", "raw_text": "string"}
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with temporary(batch_df, home.spark) as records_df:
            sales.append(batch, records_df.filter(F.col("is_good")))
            quarantine.append(batch, records_df.filter(~F.col("is_good")))

    parsed_df = exports.parse_exports(exports.stream_exports(inbox, line_break))
    catch_up(
        for_each_batch(parsed_df, sales.folder, process_batch), home / "checkpoint"
    )
    valid_df = sales.read().withColumn("is_good", F.lit(True))
    invalid_df = quarantine.read().withColumn("is_good", F.lit(False))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        *parsed_df.columns
    )
