"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import uniform
from shelfcast.llm.frames import find_skewed_ranks, with_offsets


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's highest-scoring shard; shard ``i`` is chosen in proportion to ``weights[i]``.

    A score depends only on the key's string value, the shard index and its weight. Adding a shard
    therefore only moves records into it, and setting a shard's weight to 0 only moves its records.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("shard weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform_hash = uniform(F.xxhash64(key.cast("string"), shard))
        return F.struct(
            (weight / -F.log(uniform_hash)).alias("bid"), shard.alias("shard")
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, derived from the key, and ``slot``, a contiguous 0-based index in the shard.

    Slots are ordered by key hash and then by row hash, which gives each shard a deterministic
    pseudorandom order. They are planned from the key column alone, so rows are shuffled only once.

    Rows with the same key, including null, go to the same shard; duplicate rows each get a slot. No
    other column affects the shard, empty input returns no rows, and existing ``shard`` and ``slot``
    columns are replaced.
    """
    sharded_df = df.select(
        rendezvous_shard(F.col(key_col), weights).alias("group"),
        F.xxhash64(F.col(key_col).cast("string")).alias("rank"),
        F.lit(1).alias("size"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    if hot_keys := find_skewed_ranks(sharded_df):
        salted_rank = F.when(F.col("rank").isin(hot_keys), row_hash).otherwise(
            F.col("rank")
        )
        sharded_df = sharded_df.withColumn("rank", salted_rank)
    return with_offsets(sharded_df, row_hash).select(
        "row.*", F.col("group").alias("shard"), F.col("offset").alias("slot")
    )
