"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
blocks it takes from each source. A source's draws are numbered across shards, mapped through a
per-epoch pseudorandom permutation of its block indices, and joined to the blocks by index.
Planning uses only word counts; the text is shuffled once, at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import evaluate_once, permute_index, hash_columns, words
from shelfcast.llm.frames import (
    broadcast_if_small,
    to_keyed_rows,
    with_offsets,
    explode_range,
    anti_join_keys,
)
from shelfcast.sources.folders import materialized

RECORD_COLUMNS = ("doc_id", "source", "text")


@dataclass(frozen=True)
class MixConfig:
    """Sampling volume and output layout of a mix."""

    volume: float = 1.5  # ratio of output words to corpus words
    most_epochs: int = 2  # maximum number of times a word may be sampled
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.most_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"a recipe needs positive sizes, not {self}")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. Its tables wrap the source in a ``group`` struct for null-safe joins."""

    docs: DataFrame
    recipe: MixConfig
    sources: DataFrame  # group, source_size, target
    packed: DataFrame  # one row per document: key, doc_id, group, size, offset
    draws: DataFrame  # one row per output block: shard, slot, group, block, length

    def accounts(self) -> DataFrame:
        """Return sampling statistics for each document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words sampled from the document, including repeats. Its sum per
        source equals the target, rounded to the nearest word.
        """
        sampled = (
            self._pieces()
            .groupBy("group", "offset", "size")
            .agg(F.sum("n").alias("taken"))
        )
        # Any number of empty documents can share an offset, so they bypass the join to avoid skew.
        non_empty = self.packed.filter("size > 0")
        empty = self.packed.filter("size = 0")
        doc_stats = non_empty.join(sampled, ["group", "offset", "size"], "left")
        doc_stats = doc_stats.unionByName(empty, allowMissingColumns=True).fillna(
            {"taken": 0}
        )
        return doc_stats.join(self.sources, "group").select(
            "doc_id", "size", "source_size", "target", "taken", "group.source"
        )

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``source``, ``doc_ids`` and ``tokens`` for each output block.

        A block can be short only at the end of an epoch or when its source reaches its target.
        """
        segments = F.collect_list(F.struct("shard", "slot", "skip", "n")).alias(
            "pieces"
        )
        doc_segments = self._pieces().groupBy("key", "offset").agg(segments)

        def slice_tokens(tokens: Column) -> Column:
            return F.transform(
                "pieces",
                lambda p: p.withField("part", F.slice(tokens, p.skip + 1, p.n)),
            )

        parts = (
            self._distinct_records()
            .join(doc_segments, "key")
            .select(
                "doc_id",
                "source",
                "offset",
                F.inline(evaluate_once(words("text"), slice_tokens)),
            )
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "part"))
        )
        block_parts = parts.groupBy("shard", "slot", "source").agg(
            sorted_parts.alias("parts")
        )
        output_cols = {
            "doc_ids": F.col("parts.doc_id"),
            "tokens": F.flatten("parts.part"),
        }
        return block_parts.withColumns(output_cols).drop("parts")

    def documents(self) -> DataFrame:
        """Return the mix as whole rows, each once per sampled block that contains its middle word.

        Draw counts are averaged over duplicate rows and rounded.
        """
        midpoint = F.shiftright("size", 1)
        midpoint_segments = self._pieces().filter(
            midpoint.between(F.col("skip"), F.expr("skip + n - 1"))
        )
        draw_counts = midpoint_segments.groupBy("key").agg(F.count("*").alias("draws"))
        key_counts = draw_counts.join(self.packed.groupBy("key").count(), "key")
        n_repeats = F.round(F.col("draws") / F.col("count")).cast("int").alias("times")
        repeat_counts = broadcast_if_small(
            materialized(key_counts.select("key", n_repeats))
        )
        sampled = to_keyed_rows(self.docs, hash_columns(*RECORD_COLUMNS)).join(
            repeat_counts, "key"
        )
        return sampled.select(F.inline(F.array_repeat("row", F.col("times"))))

    def _distinct_records(self) -> DataFrame:
        """Return deduplicated records with their ``key``, without blocking skew join optimisation.

        Adaptive query execution cannot split a skewed join that is fed by an aggregation, so only
        the duplicate records are aggregated, and that result is materialized.
        """
        records = self.docs.select(
            hash_columns(*RECORD_COLUMNS).alias("key"), *RECORD_COLUMNS
        )
        duplicate_keys = materialized(
            self.packed.groupBy("key").count().filter("count > 1").drop("count")
        )
        deduped = records.join(
            broadcast_if_small(duplicate_keys), "key"
        ).dropDuplicates(["key"])
        return anti_join_keys(records, F.col("key"), duplicate_keys).unionByName(
            materialized(deduped)
        )

    def _pieces(self) -> DataFrame:
        """Return the document segments in each sampled block: ``n`` words from offset ``skip``."""
        block_size = F.lit(self.recipe.block_words)
        doc_start = F.col("offset")
        doc_end = F.col("offset") + F.col("size")
        block_ids = F.sequence(
            _div(doc_start, block_size), _div(doc_end - 1, block_size)
        )
        doc_blocks = self.packed.filter(F.col("size") > 0).withColumn(
            "block", F.explode(block_ids)
        )
        block_start = F.col("block") * block_size
        start = F.greatest(doc_start, block_start)
        end = F.least(doc_end, block_start + F.col("length"))
        segments = doc_blocks.join(self.draws, ["group", "block"]).filter(start < end)
        return segments.withColumns({"skip": start - doc_start, "n": end - start})


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` by ``source``, given a table of ``source`` and ``weight``.

    The configured volume is allocated to sources by weight. Each source is capped at its epoch
    limit, and the excess is redistributed. The plan does not depend on partitioning or row order.

    Null is treated as a regular source. A source without a positive weight is not sampled, and one
    listed twice uses its larger weight. Documents with no words are never sampled, and long ones
    span blocks. Duplicate rows and rows with null ids count as separate documents. Empty input gives
    an empty mix. Extra columns are not read, and are returned only by :meth:`MixPlan.documents`.
    """
    doc_sizes = docs.select(
        hash_columns(*RECORD_COLUMNS).alias("key"),
        "doc_id",
        F.struct("source").alias("group"),
        F.size(words("text")).cast("long").alias("size"),
    )
    doc_sizes = materialized(
        doc_sizes.withColumn("rank", F.xxhash64("key", F.lit(config.seed)))
    )
    sources = materialized(_allocate_source_targets(doc_sizes, weights, config))
    packed = materialized(with_offsets(doc_sizes).drop("rank"))
    # Materialize the draws too, or Spark would size them from the small counts table and broadcast them.
    return MixPlan(
        docs,
        config,
        sources,
        packed,
        materialized(_assign_blocks_to_slots(sources, config)),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(weight) for weight in pattern])[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate target word counts by water-filling, over one row per source.

    Sources are sorted by capacity per unit of weight. The water level (words per unit of weight) is
    the maximum that any source would get if all preceding sources were at capacity.
    """
    source_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * config.most_epochs

    saturation_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "group"
    )
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_budget = F.sum("source_size").over(full_window) * float(config.volume)
    remaining_words = word_budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    level = F.when(weight > 0, remaining_words / remaining_weight)

    target = F.least(
        capacity, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    levels = source_sizes.join(source_weights, "group", "left").withColumn(
        "level", level
    )
    return levels.select("group", "source_size", target.alias("target"))


def _assign_blocks_to_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each shard slot a source block and the number of words to take from it."""
    size = F.col("source_size")
    block_size = F.lit(config.block_words)
    target = F.round("target").cast("long")
    n_blocks = _div(size + block_size - 1, block_size)
    n_full_blocks = _div(size, block_size)
    quota = _div(target, size) * n_blocks + _div(
        target % size + block_size - 1, block_size
    )
    counts = _sample_shard_counts(
        sources.filter(target > 0).withColumn("quota", quota), config
    )

    def sum_preceding_counts(partition_col: str, order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - F.col("count")

    slot_ranges = counts.withColumns(
        {
            "first_draw": sum_preceding_counts("group", "shard"),
            "first_slot": sum_preceding_counts("shard", "group"),
            "n_slots": F.sum("count").over(Window.partitionBy("shard")),
        }
    )
    slots = explode_range(slot_ranges, "count", "nth")

    seed = F.lit(config.seed)
    draw_index = F.col("first_draw") + F.col("nth")
    epoch = _div(draw_index, n_blocks)
    index_in_epoch = draw_index % n_blocks
    slot = permute_index(
        F.col("first_slot") + F.col("nth"), F.col("n_slots"), F.xxhash64("shard", seed)
    )
    # Keep a source's partial block last in each epoch, so the number of words sampled so far is known.
    permuted_block = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64("group", epoch, seed)
    )
    remaining_words = F.least(size, target - epoch * size) - index_in_epoch * block_size
    return slots.select(
        "shard",
        slot.alias("slot"),
        "group",
        F.when(index_in_epoch < n_full_blocks, permuted_block)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.least(block_size, remaining_words).alias("length"),
    )


def _sample_shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample each shard's block ``count`` per source from a multinomial conditioned on the quotas.

    Independent draws would miss the targets and exceed the epoch limit. Conditioning on the totals
    is equivalent to randomly permuting one entry per block and splitting the result into shards.
    """
    offset = F.sum("quota").over(Window.orderBy("group")) - F.col("quota")
    source_ranges = sources.withColumns(
        {"first": offset, "all": F.sum("quota").over(Window.partitionBy())}
    )
    position = permute_index(
        F.col("first") + F.col("ticket"), F.col("all"), F.lit(config.seed)
    )
    shard = _div(position, F.lit(config.shard_blocks))
    assignments = explode_range(source_ranges, "quota", "ticket").withColumn(
        "shard", shard
    )
    return assignments.groupBy("shard", "group", "source_size", "target").count()


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
