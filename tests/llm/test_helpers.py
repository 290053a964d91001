import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import frames
from shelfcast.llm.batches import TokenizedTexts, slice_by_bytes
from shelfcast.llm.columns import permute_index
from shelfcast.llm.components import connected_components
from tests.support import collect_sorted


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é🙂\n\t\x1c\u00a0", max_size=12), max_size=5))
def test_tokens_and_offsets_match_regex(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = tokenized.spellings.take(tokenized.codes).to_pylist()
    assert list(zip(tokenized.owners, tokens, tokenized.starts, tokenized.ends)) == [
        (text_index, match[0], *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
    ]


def test_slice_by_bytes_covers_all_rows_without_splitting_texts():
    texts = pa.array(["abc", None, "defgh" * 9, "", "i", "jk"])
    assert list(slice_by_bytes(texts, most_bytes=4)) == [slice(0, 3), slice(3, 6)]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_is_bijective_and_depends_on_key(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = map(list, zip(*spark.range(size).select(permuted_cols).collect()))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 7 or first != second != sorted(second)


def test_offsets_are_contiguous_per_group_with_skewed_duplicates(spark):
    record_id = F.least("id", F.lit(300))
    df = spark.range(1000).select(
        F.nullif(record_id % 3, F.lit(0)).alias("group"),
        F.xxhash64(record_id).alias("rank"),
        (record_id % 7).alias("size"),
    )
    end_offsets = {}
    for group, offset, size in collect_sorted(
        frames.with_offsets(df), "group offset size"
    ):
        assert offset == end_offsets.get(group, 0)
        end_offsets[group] = offset + size
    assert end_offsets == dict(df.groupBy("group").sum("size").collect())
    salted_counts_df = frames._with_salt(df, n_cells=32).groupBy("rank", "salt").count()
    assert salted_counts_df.agg(F.max("count")).first()[0] < 64


def test_explode_range_is_complete_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(frames, "RANGE_CHUNK", 4)
    exploded_df = frames.explode_range(spark.range(10), "id", "nth")
    assert collect_sorted(exploded_df) == [(n, i) for n in range(10) for i in range(n)]


def test_connected_components_handles_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (5000, 5000),
    ]
    with frames.CheckpointScope() as checkpoints:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), checkpoints
        )
        summary_df = components_df.groupBy("group").agg(
            F.min("node"), F.max("node"), F.count("*")
        )
        assert collect_sorted(summary_df.drop("group")) == [
            (0, 199, 200),
            (1000, 1099, 100),
        ]
