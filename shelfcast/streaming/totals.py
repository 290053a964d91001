"""Streaming daily and weekly aggregates that accept arbitrarily late invoice lines.

Any week or day may still change, so no watermark could bound a state store. The target tables hold
the state instead: each micro-batch is aggregated and upserted into the affected partitions.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.money import MONEY_TYPE, coalesce_zero
from shelfcast.operators.calendars import (
    WEEK_FLAGS,
    week_holiday_flag,
    week_payday_flag,
)
from shelfcast.operators.corrections import add_up
from shelfcast.operators.filters import filter_not_null
from shelfcast.operators.panels import period_totals
from shelfcast.plans.run import Run
from shelfcast.series import DAILY, WEEKLY
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder, temporary
from shelfcast.sources.schemas import INVOICE_LINES, SERIES, to_ddl
from shelfcast.sources.warehouse import DatedTable
from shelfcast.streaming.landing import replay
from shelfcast.streaming.state import for_each_batch

# The deduplication key is every column except the ingestion timestamp.
DEDUP_KEY_SCHEMA = {
    name: dtype for name, dtype in INVOICE_LINES.items() if name != "loaded_at"
}

# The Bloom filter has at most 2 ** BLOOM_FILTER_BITS words and is broadcast to every executor.
BLOOM_FILTER_BITS = 20

WEEKLY_TOTAL_SCHEMA = {
    "week_start": "date",
    **SERIES,
    "weekly_sales": MONEY_TYPE,
    "line_count": "bigint",
    "has_holiday": "int",
    "has_payday": "int",
}
DAILY_TOTAL_SCHEMA = {
    "date": "date",
    **SERIES,
    "line_count": "bigint",
    "resent_rows": "bigint",
    "daily_sales": MONEY_TYPE,
}


def stream_weekly_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream invoice lines into a table of weekly sales per series with holiday and payday flags."""
    run = Run(spark, source, settings, target)
    warehouse = run.warehouse.within("stream_weekly_totals")
    table = warehouse.updated("weekly_totals", WEEKLY.time).declared(
        WEEKLY_TOTAL_SCHEMA
    )
    build_writer = partial(keep_weekly_totals, run=run, table=table)
    replay(
        run.inputs.invoice_lines,
        [*DAILY.grain, "sale_dollars"],
        warehouse.root,
        build_writer,
    )
    return table.read()


def keep_weekly_totals(
    lines: DataFrame, run: Run, table: DatedTable
) -> DataStreamWriter:
    """Return a stream writer that adds each micro-batch's weekly totals to ``table``."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        weekly_df = (
            period_totals(batch_df, WEEKLY, line_count=F.count("*"))
            .transform(week_holiday_flag, WEEKLY.time, run.inputs.holiday_dates)
            .transform(week_payday_flag, WEEKLY.time, run.settings.paydays)
        )
        table.upsert(
            f"batch {batch}",
            weekly_df,
            partial(add_up, keys=WEEKLY.grain, latest=WEEK_FLAGS),
        )

    return for_each_batch(lines, table.folder, process_batch)


def stream_drop_resent_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream invoice lines into deduplicated daily totals, counting duplicates separately."""
    run = Run(spark, source, settings, target)
    warehouse = run.warehouse.within("stream_drop_resent_lines")
    table = warehouse.updated("daily_totals", DAILY.time).declared(DAILY_TOTAL_SCHEMA)
    build_writer = partial(
        count_lines_once,
        seen=DeduplicationState(warehouse.root / "distinct_lines"),
        table=table,
    )
    replay(run.inputs.invoice_lines, DEDUP_KEY_SCHEMA, warehouse.root, build_writer)
    return table.read()


class DeduplicationState:
    """All distinct invoice lines seen so far, partitioned by sale month and batch ID."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def lines(self, days: Collection[date], before: int) -> DataFrame:
        """Read lines sold on ``days`` from earlier batches, listing only the matching month partitions."""
        partitions = {f"month={day:%Y%m}" for day in days}.intersection(
            self.folder.names()
        )
        reader = self.folder.spark.read.schema(
            to_ddl({**DEDUP_KEY_SCHEMA, "batch": "bigint"})
        )
        if partitions:
            reader = reader.option("basePath", self.folder.path)
        stored = reader.parquet(
            *(f"{self.folder.path}/{partition}" for partition in partitions)
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
        return stored.filter(f"batch < {before} AND date IN ({date_literals})").select(
            *DEDUP_KEY_SCHEMA
        )

    def fingerprints(self, days: Collection[date], before: int) -> DataFrame:
        """Return the ``fingerprint`` of each line sold on ``days`` from earlier batches."""
        return self.lines(days, before).select(_fingerprint())

    def append(self, batch: int, lines: DataFrame) -> None:
        """Write a batch's lines without a shuffle, overwriting any earlier attempt at that batch."""
        month = F.year("date") * 100 + F.month("date")
        output_df = lines.withColumns({"month": month, "batch": F.lit(batch)})
        writer = output_df.write.partitionBy("month", "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, "overwrite"
        )


def count_lines_once(
    lines: DataFrame, seen: DeduplicationState, table: DatedTable
) -> DataStreamWriter:
    """Append each batch's new lines to ``seen`` and update totals and duplicate counts in ``table``.

    A line whose fingerprint occurs once is new, so only duplicate candidates are shuffled and
    compared on the full key. The totals add every row and then retract the duplicates, so the
    aggregation itself needs no fingerprints.
    """
    spark = table.folder.spark

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        # Sale dates prune the reads of stored lines and totals. An initial load has neither.
        has_history = batch > 0 or table.exists()
        dates_arrow = (
            batch_df.filter(F.lit(has_history)).select("date").distinct().toArrow()
        )
        sale_dates = dates_arrow["date"].to_pylist()
        fingerprints = seen.fingerprints(sale_dates, before=batch).union(
            batch_df.select(_fingerprint())
        )
        with temporary(_build_bloom_filter(fingerprints), spark) as bloom_filter:
            candidates_df, unique_df = _split_duplicate_candidates(
                batch_df, bloom_filter
            )
            stored, _ = _split_duplicate_candidates(
                seen.lines(sale_dates, before=batch), bloom_filter
            )
            with temporary(
                _deduplicate_and_flag_new(stored, candidates_df), spark
            ) as deduped_df:
                entries = _build_duplicate_retractions(deduped_df).unionByName(
                    _to_daily_increments(batch_df)
                )
                table.upsert(
                    f"batch {batch}",
                    entries,
                    _sum_daily_increments,
                    spark.createDataFrame(dates_arrow),
                )
                first_seen_df = deduped_df.filter("is_new").select(*DEDUP_KEY_SCHEMA)
                seen.append(batch, first_seen_df.unionByName(unique_df))

    valid_df = filter_not_null(lines, *DAILY.grain).select(*DEDUP_KEY_SCHEMA)
    return for_each_batch(valid_df, table.folder, process_batch)


def _fingerprint() -> Column:
    """Hash the deduplication key. Duplicates always share a hash; distinct lines may collide."""
    return F.xxhash64(*DEDUP_KEY_SCHEMA).alias("fingerprint")


def _bloom_filter_position() -> dict[str, Column]:
    """Return a fingerprint's Bloom filter word index (``word``) and two-bit mask (``bits``)."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(fingerprint, {offset}) & 63))"
        for offset in (0, 6)
    )
    word_index = F.shiftrightunsigned("fingerprint", 64 - BLOOM_FILTER_BITS)
    return {"word": word_index, "bits": F.expr(" | ".join(bit_exprs))}


def _build_bloom_filter(fingerprints: DataFrame) -> DataFrame:
    """Build a Bloom filter of repeated fingerprints, with one ``marks`` bitmask per ``word``."""
    repeated_df = fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    return (
        repeated_df.withColumns(_bloom_filter_position())
        .groupBy("word")
        .agg(F.bit_or("bits").alias("marks"))
    )


def _split_duplicate_candidates(
    lines: DataFrame, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into possible duplicates and lines guaranteed to be unique."""
    hashed_df = lines.select("*", _fingerprint()).withColumns(_bloom_filter_position())
    joined_df = hashed_df.join(F.broadcast(bloom_filter), "word", "left")
    is_candidate = F.expr("(marks & bits) <=> bits")
    return joined_df.filter(is_candidate).select(*DEDUP_KEY_SCHEMA), joined_df.filter(
        ~is_candidate
    ).select(*DEDUP_KEY_SCHEMA)


def _deduplicate_and_flag_new(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming lines, adding a ``copies`` count and an ``is_new`` flag."""
    combined_df = stored.withColumn("copies", F.lit(0)).union(
        incoming.withColumn("copies", F.lit(1))
    )
    counts_df = combined_df.groupBy(*DEDUP_KEY_SCHEMA).agg(
        F.sum("copies").alias("copies"), (F.min("copies") == 1).alias("is_new")
    )
    return counts_df.filter(F.col("copies") > 0)


def _to_daily_increments(batch_df: DataFrame) -> DataFrame:
    """Convert each row to an increment to its daily totals, assuming it is not a duplicate."""
    return batch_df.withColumns(
        {
            "line_count": F.lit(1),
            "resent_rows": F.lit(0),
            DAILY.value: F.col("sale_dollars"),
        }
    ).select(*DAILY_TOTAL_SCHEMA)


def _build_duplicate_retractions(deduped_df: DataFrame) -> DataFrame:
    """Build daily deltas that retract duplicates from the totals and count them in ``resent_rows``."""
    duplicate_count = F.col("copies") - F.col("is_new").cast("int")
    return period_totals(
        deduped_df.filter(duplicate_count > 0),
        DAILY,
        line_count=-F.sum(duplicate_count),
        resent_rows=F.sum(duplicate_count),
        daily_sales=F.sum(-duplicate_count * F.col("sale_dollars")),
    ).select(*DAILY_TOTAL_SCHEMA)


def _sum_daily_increments(entries: DataFrame) -> DataFrame:
    """Sum increments per series and day. Only sales net of duplicates must fit the column type."""
    return add_up(entries, DAILY.grain).withColumn(
        DAILY.value, coalesce_zero(DAILY.value)
    )
