"""Scale partition counts with input size to keep the data volume per task constant."""

from math import ceil
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import Folder

# This much Parquet holds under a million sale lines: a few hundred MB to aggregate or gap-fill.
BYTES_PER_TASK = 8 << 20

# Staged tables are clustered and compress several times better, so they are sized by row count.
ROWS_PER_TASK = 500_000

# Each file size lookup costs a round trip, so a large table's size is estimated from a sample.
MAX_SAMPLED_FILES = 64

# Session config key for the number of tasks that series are partitioned across. All steps of a job
# must use the same value, or a gap-filled panel would be reshuffled.
SERIES_TASKS_KEY = "shelfcast.seriesTasks"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
LEAF_PARALLELISM_KEY = "spark.sql.leafNodeDefaultParallelism"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def estimate_task_count(df: DataFrame) -> int:
    """Estimate one task per ``BYTES_PER_TASK`` of input files; return 0 if there are no files."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: ceil(len(files) / MAX_SAMPLED_FILES)]
    avg_file_bytes = fmean(
        Folder(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return ceil(len(files) * avg_file_bytes / BYTES_PER_TASK)


def tune_partitions(df: DataFrame) -> DataFrame:
    """Raise the session's scan and shuffle parallelism to fit ``df``, and return it unchanged.

    A scan task holds partial aggregates for all of its input, many times the size of its files.
    AQE coalesces an aggregation's small partitions but never splits a large one. The initial scan
    and shuffle partition counts can only be set on the session, and are never lowered here.
    Unless an advisory partition size is already set, coalescing stops near a scan task's size.
    """
    _ensure_parallelism(df.sparkSession, estimate_task_count(df))
    return df


def tune_partitions_for_stage(staged_df: DataFrame) -> DataFrame:
    """Like :func:`tune_partitions`, but by row count, for jobs that start from a staged table."""
    _ensure_parallelism(staged_df.sparkSession, ceil(staged_df.count() / ROWS_PER_TASK))
    return staged_df


def _ensure_parallelism(spark: SparkSession, num_tasks: int) -> None:
    conf = spark.conf
    conf.set(SERIES_TASKS_KEY, num_tasks)
    if num_tasks > int(
        conf.get(INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(INITIAL_PARTITIONS_KEY, num_tasks)
    cores = spark.sparkContext.defaultParallelism
    scan_partitions = conf.get(SCAN_PARTITIONS_KEY, None) or conf.get(
        LEAF_PARALLELISM_KEY, None
    )
    if num_tasks > int(scan_partitions or cores):
        conf.set(SCAN_PARTITIONS_KEY, num_tasks)
    if num_tasks > cores and not conf.get(ADVISORY_PARTITION_SIZE_KEY, None):
        conf.set(ADVISORY_PARTITION_SIZE_KEY, 2 * BYTES_PER_TASK)
