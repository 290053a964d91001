"""Shared DataFrame utilities: temporary checkpoints, size-checked broadcasts and offsets."""

from contextlib import ExitStack
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import uniform
from shelfcast.sources.folders import materialized, temporary

BROADCAST_ROWS = 500_000
RANGE_CHUNK = 65_536


class CheckpointScope(ExitStack):
    """Manage tables in the shared checkpoint folder that survive executor loss, deleted on exit."""

    def table(self, df: DataFrame) -> DataFrame:
        return self.enter_context(temporary(df, df.sparkSession))

    def join_back(self, df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
        """Join ``df`` to an aggregated DataFrame on ``key``.

        Adaptive query execution splits a skewed key only if no aggregation feeds the join directly,
        so the aggregate is checkpointed first.
        """
        return df.join(self.table(agg_df), key)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id. The ids are stable only after the DataFrame is materialized."""
    return df.withColumn(name, F.monotonically_increasing_id())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of narrow, fixed-width rows if within ``BROADCAST_ROWS``."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def anti_join_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose key appears in the ``key`` column of the materialized ``excluded_df``."""
    excluded_keys = broadcast_if_small(excluded_df.select("key"))
    return (
        to_keyed_rows(df, key).join(excluded_keys, "key", "left_anti").select("row.*")
    )


def explode_range(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 0 to ``count_col - 1``, spreading chunks across tasks."""
    last_index = F.col(count_col) - 1
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(RANGE_CHUNK)))
    chunked = df.filter(last_index >= 0).withColumn(name, chunk_starts)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_indices = F.sequence(
        F.col(name), F.least(F.col(name) + RANGE_CHUNK - 1, last_index)
    )
    return chunked.repartition(n_partitions, *chunked.columns).withColumn(
        name, F.explode(chunk_indices)
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, deduplicated on the hash column ``lot``.

    Rows are prefiltered to roughly that count so that few reach the task that applies the limit.
    """
    fraction = max_rows / max(df.count(), 1)
    sampled = df.filter(uniform("lot") < fraction).dropDuplicates(["lot"])
    return sampled.orderBy("lot").limit(max_rows)


def with_offsets(df: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows within each ``group``.

    Rows are ordered by the 64-bit hash ``rank`` and then ``tiebreakers``, but the order within a
    skewed rank (see :func:`find_skewed_ranks`) is nondeterministic. To avoid processing a whole
    group in one task, it is split into sqrt(row count) buckets and only their totals are combined.
    The input is read more than once, so it must be deterministic.
    """
    n_cells = isqrt(df.count()) + 1
    bucket = F.floor(uniform("rank") * n_cells).alias("part")
    bucketed = _with_salt(df, n_cells).withColumn(
        "cell", F.struct("group", bucket, "salt")
    )
    totals = bucketed.groupBy("cell").agg(F.sum("size").alias("size"))
    starts = totals.select(
        "cell", _sum_preceding_sizes("cell.group", "cell").alias("start")
    )
    offset = F.col("start") + _sum_preceding_sizes("cell", "rank", *tiebreakers)
    return bucketed.join(materialized(starts), "cell").select(
        *df.columns, offset.alias("offset")
    )


def find_skewed_ranks(df: DataFrame) -> list[int]:
    """Return ``rank`` values with over 2 * sqrt(n) of the n rows; fewer than sqrt(n) can qualify."""
    threshold = 2 * (isqrt(df.count()) + 1)
    return [
        rank
        for rank, _ in df.groupBy("rank")
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    ]


def _sum_preceding_sizes(partition_col: str, *order: Column | str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _with_salt(df: DataFrame, n_cells: int) -> DataFrame:
    """Add a ``salt`` column to spread skewed ranks across partitions.

    The salt depends on row position, so the salted rows are materialized.
    """
    unsalted = df.withColumn("salt", F.lit(0).cast("long"))
    skewed_ranks = find_skewed_ranks(df)
    if not skewed_ranks:
        return unsalted
    is_skewed = F.col("rank").isin(skewed_ranks)
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_cells)) + 1
    salted = materialized(df.filter(is_skewed).withColumn("salt", salt))
    return unsalted.filter(~is_skewed).unionByName(salted)
