import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import collect_sorted


def collect_shard_assignments(spark, *weight_lists) -> list[tuple]:
    shard_columns = [rendezvous_shard(F.col("id"), weights) for weights in weight_lists]
    return spark.range(20_000).select(shard_columns).collect()


def assert_contiguous_slots(sharded_df) -> None:
    slots = collect_sorted(sharded_df, "shard slot")
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 2, 0, 5])
    )
    assert [counts[shard] for shard in range(4)] == pytest.approx(
        [2500, 5000, 0, 12_500], rel=0.06
    )


def test_resharding_moves_records_only_to_added_or_from_removed_shards(spark):
    assignments = collect_shard_assignments(spark, [1, 2, 1], [1, 2, 1, 1], [1, 0, 1])
    moved = [after_add for before, after_add, _ in assignments if after_add != before]
    assert set(moved) == {3} and len(moved) == pytest.approx(4000, rel=0.06)
    assert {
        before for before, _, after_remove in assignments if after_remove != before
    } == {1}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)


def test_assigns_slots_to_edge_case_rows_regardless_of_partitioning(odd, nothing):
    sharded_df = assign_shards(odd, [1, 1, 1])
    columns = "shard slot doc_id text source"
    assert_contiguous_slots(sharded_df)
    assert sorted(sharded_df.columns) == sorted(
        odd.columns
    ) and sharded_df.count() == len(EDGE_CASE_ROWS)
    assert len(set(collect_sorted(sharded_df, "doc_id shard"))) == len(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert collect_sorted(
        assign_shards(odd.repartition(5), [1, 1, 1]), columns
    ) == collect_sorted(sharded_df, columns)
    assert assign_shards(nothing, [1]).isEmpty()


def test_sharding_is_deterministic_for_hot_key_with_duplicate_rows(spark):
    skewed_df = spark.range(3000).selectExpr(
        "least(id, 1000) AS doc_id", "least(id, 2000) AS payload"
    )
    sharded_df = assign_shards(skewed_df, [1, 1])
    assert_contiguous_slots(sharded_df)
    assert collect_sorted(
        assign_shards(skewed_df.repartition(3), [1, 1])
    ) == collect_sorted(sharded_df)


def test_job_computes_size_and_shard_for_every_document(spark, shared):
    sharded_df = queries.document_shards(spark, shared)
    texts = collect_sorted(queries.table(spark, shared, "documents"), "doc_id text")
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert collect_sorted(sharded_df, "doc_id size text_crc32") == expected
    assert set(
        collect_sorted(sharded_df.filter("grown_shard != shard"), "grown_shard")
    ) == {(8,)}
    assert_contiguous_slots(sharded_df)
