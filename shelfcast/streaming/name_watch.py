"""Alerts for stores that appear under a name they have not used before."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.audits import STORE_AND_NAME
from shelfcast.operators.filters import filter_not_null, flag_excluded
from shelfcast.plans.run import Run
from shelfcast.sources.folders import Folder
from shelfcast.streaming.landing import replay
from shelfcast.streaming.state import FINAL_BATCH, BatchLog, Snapshot, for_each_batch

FIRST_SEEN_SCHEMA = {
    "store_number": "string",
    "store_name": "string",
    "first_loaded_at": "timestamp_ntz",
}
NEW_NAME_SCHEMA = FIRST_SEEN_SCHEMA | {"is_held": "boolean", "part": "int"}
ARRIVAL_ORDER = ("first_loaded_at", "store_name")
NAME_HISTORY_SCHEMA = {
    "store_number": "string",
    "store_name": "string",
    "name_number": "int",
    "previous_name": "string",
    "first_loaded_at": "timestamp_ntz",
    "is_excluded": "boolean",
}


def stream_store_name_watch(
    spark: SparkSession, source: str, target: str | None = None, end: bool = False
) -> DataFrame:
    """Raise one alert for each name of a store after its first, flagging exclusion rule matches.

    Names first seen at the latest timestamp are reported but not committed, since a later run may
    bring more with that timestamp. Setting ``end`` or running without a target commits them.
    """
    run = Run(spark, source, target=target)
    job_dir = run.warehouse.root / "stream_store_name_watch"
    tracker = StoreNameTracker(job_dir, run.inputs.name_exclusions)
    replay(
        run.inputs.invoice_lines,
        [*STORE_AND_NAME, "loaded_at"],
        job_dir,
        tracker.writer,
    )
    if end or not target:
        tracker.release_all()
    return tracker.alerts(with_held=True)


class StoreNameTracker:
    """Numbers each store's names in arrival order and writes each name once.

    A name first seen at a batch's latest timestamp is buffered, because the next batch may contain
    another with the same timestamp that sorts before it. New names are range-partitioned in sort
    order, so numbering a store with many names is spread across several tasks.
    """

    def __init__(self, job_dir: Folder, exclusion_rules: DataFrame) -> None:
        self.rules = exclusion_rules
        self.names = BatchLog(job_dir / "names", NAME_HISTORY_SCHEMA)
        self.fresh = Snapshot(job_dir / "fresh_names", NEW_NAME_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            filter_not_null(lines, *STORE_AND_NAME), self.names.folder, self._watch
        )

    def release_all(self) -> None:
        """Finalize the stream by numbering and flushing all buffered names."""
        self.names.append(FINAL_BATCH, self._held())

    def alerts(self, with_held: bool = False) -> DataFrame:
        """Return committed alerts, plus alerts for buffered names if ``with_held`` is set."""
        names_df = self.names.read()
        if with_held and not self.names.has_ended():
            names_df = names_df.unionByName(self._held())
        return names_df.filter(F.col("name_number") > 1)

    def _held(self) -> DataFrame:
        return self._numbered(FINAL_BATCH, self.fresh.read().filter("is_held"))

    def _watch(self, batch_df: DataFrame, batch: int) -> None:
        incoming_df = batch_df.select(
            *STORE_AND_NAME, F.col("loaded_at").alias("first_loaded_at")
        )
        candidates_df = (
            self.fresh.read(batch)
            .filter("is_held")
            .select(*FIRST_SEEN_SCHEMA)
            .unionByName(incoming_df)
        )
        first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
        max_loaded_at = candidates_df.agg(F.max("first_loaded_at")).scalar()
        self.fresh.save(
            batch,
            candidates_df.groupBy(*STORE_AND_NAME)
            .agg(first_loaded_at)
            .join(self.names.read(before=batch), STORE_AND_NAME, "left_anti")
            .withColumn("is_held", F.col("first_loaded_at") == max_loaded_at)
            .repartitionByRange("store_number", *ARRIVAL_ORDER)
            .withColumn("part", F.spark_partition_id()),
        )
        self.names.append(
            batch, self._numbered(batch, self.fresh.read().filter(~F.col("is_held")))
        )

    def _numbered(self, batch: int, new_names_df: DataFrame) -> DataFrame:
        arrival_window = Window.partitionBy("store_number", "part").orderBy(
            *ARRIVAL_ORDER
        )
        name_number = (
            F.col("names_before") + F.row_number().over(arrival_window)
        ).cast("int")
        previous_name = F.coalesce(
            F.lag("store_name").over(arrival_window), "name_before"
        )
        with_offsets_df = new_names_df.join(
            self._starts(batch, new_names_df), ["store_number", "part"]
        )
        numbered_df = with_offsets_df.withColumns(
            {"name_number": name_number, "previous_name": previous_name}
        )
        return flag_excluded(numbered_df, self.rules).select(*NAME_HISTORY_SCHEMA)

    def _starts(self, batch: int, new_names_df: DataFrame) -> DataFrame:
        """Return the offset and preceding name per store and partition, over stored and new names."""

        def summarize_partitions(names_df: DataFrame, *order_columns: str) -> DataFrame:
            latest_name = F.max_by("store_name", F.struct(*order_columns)).alias("last")
            return names_df.groupBy("store_number", "part").agg(
                F.count("*").alias("names"), latest_name
            )

        stored_df = self.names.read(before=batch).withColumn("part", F.lit(-1))
        summary_df = summarize_partitions(stored_df, "name_number").unionByName(
            summarize_partitions(new_names_df, *ARRIVAL_ORDER)
        )
        store_window = Window.partitionBy("store_number").orderBy("part")
        return summary_df.select(
            "store_number",
            "part",
            (F.sum("names").over(store_window) - F.col("names")).alias("names_before"),
            F.lag("last").over(store_window).alias("name_before"),
        )
