from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted

WEIGHT_SCHEMA = "source string, weight double"
RECIPE = MixConfig(block_words=16, shard_blocks=20)


@pytest.fixture(scope="module")
def docs(spark):
    """Four sources of 200, 1,000, 8,000 and 800 words, where each word is ``doc_id:position``."""
    sources = ["a"] * 10 + ["b"] * 50 + ["c"] * 400 + [None] * 40
    texts = (
        " ".join(f"{i}:{n}" for n in range([3, 37][i % 2])) for i in range(len(sources))
    )
    return documents(
        spark, ((i, text, "en", sources[i]) for i, text in enumerate(texts))
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 0.1), ("c", 1.0), (None, 0.2)], WEIGHT_SCHEMA
    )
    return mix_sources(docs, weights_df, RECIPE)


def totals(allocations_df) -> list[tuple]:
    return collect_sorted(
        allocations_df.groupBy("source", "source_size", "target").sum("taken")
    )


def test_redistributes_excess_budget_from_capped_sources(mix):
    assert totals(mix.accounts()) == [
        (None, 800, 1600, 1600),
        ("a", 200, 400, 400),
        ("b", 1000, pytest.approx(13_000 / 11), 1182),
        ("c", 8000, pytest.approx(130_000 / 11), 11_818),
    ]
    assert mix.accounts().where("taken NOT BETWEEN size AND 2 * size").isEmpty()


def test_blocks_contain_exactly_the_allocated_tokens(mix):
    blocks = mix.blocks().orderBy("shard", "slot").collect()
    assert [(b.shard, b.slot) for b in blocks] == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * 4
    token_counts = Counter(token for block in blocks for token in block.tokens)
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert max(token_counts.values()) == 2 and tokens_per_doc == dict(
        collect_sorted(mix.accounts(), "doc_id taken")
    )
    for block in blocks:
        positions = [tuple(map(int, token.split(":"))) for token in block.tokens]
        assert all(
            b == (a[0], a[1] + 1) or b[1] == 0 for a, b in zip(positions, positions[1:])
        )


def test_source_count_per_shard_has_multinomial_variance(mix):
    draws_pdf = mix.draws.select("shard", "group.source").toPandas()
    counts = (draws_pdf.source == "c").groupby(draws_pdf.shard).sum()[:-1]
    proportion = np.mean(draws_pdf.source == "c")
    assert counts.var() == pytest.approx(20 * proportion * (1 - proportion), rel=0.5)


def test_document_level_sampling_approximates_targets(mix, docs):
    sampled_df = mix.documents()
    assert sampled_df.columns == docs.columns
    tokens_per_source = Counter(
        row.source for row in sampled_df.collect() for _ in row.text.split()
    )
    assert tokens_per_source == pytest.approx(
        {None: 1600, "a": 400, "b": 1182, "c": 11_818}, rel=0.12
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def get_allocations(df, seed: int) -> list[tuple]:
        config = MixConfig(volume=0.5, block_words=16, seed=seed)
        return collect_sorted(
            mix_sources(df, assign_cyclic_weights(df, (1,)), config).accounts(),
            "doc_id taken",
        )

    assert (
        get_allocations(docs.repartition(7), 0)
        == get_allocations(docs, 0)
        != get_allocations(docs, 1)
    )


def test_weights_cycle_in_code_point_order_with_null_last(odd):
    expected = {"Books": 3, "books": 1, "web": 2, "é": 3, None: 1}
    assert dict(assign_cyclic_weights(odd, (3, 1, 2)).collect()) == expected


def test_handles_edge_case_rows_and_weights(spark, odd, nothing):
    weights = [
        ("web", 1.0),
        ("web", 0.5),
        (None, 1.0),
        ("Books", None),
        ("é", -1.0),
        ("gone", 9.0),
    ]
    mix = mix_sources(odd, spark.createDataFrame(weights, WEIGHT_SCHEMA), RECIPE)
    assert mix.accounts().count() == len(EDGE_CASE_ROWS)
    tokens_per_source = {
        source: n_tokens for source, *_, n_tokens in totals(mix.accounts())
    }
    assert tokens_per_source == {None: 280, "Books": 0, "books": 0, "web": 460, "é": 0}
    assert sum(len(block.tokens) for block in mix.blocks().collect()) == 740
    sampled_df = mix.documents()
    assert sampled_df.columns == odd.columns
    assert Counter(collect_sorted(sampled_df, "doc_id")) == {
        (None,): 2,
        (1,): 6,
        (2,): 2,
    }
    empty_mix = mix_sources(nothing, assign_cyclic_weights(nothing, (1,)))
    assert empty_mix.accounts().isEmpty() and empty_mix.blocks().isEmpty()


def test_blank_source_has_zero_allocation_for_each_row(spark):
    blank_rows = [
        (doc_id, text, "en", "blank") for doc_id in range(100) for text in (None, " ")
    ]
    docs = documents(spark, [(100, random_text(1, 40)), *blank_rows])
    allocations_df = mix_sources(
        docs, assign_cyclic_weights(docs, (1,)), RECIPE
    ).accounts()
    expected = {("blank", 0, 0.0, 0): 200, ("web", 40, 60.0, 60): 1}
    assert (
        Counter(collect_sorted(allocations_df, "source size target taken")) == expected
    )


def test_blocks_use_skew_join_for_heavily_duplicated_row(scaled_down, capsys):
    rows = [(0, random_text(0, 20))] * 1000 + [
        (n, random_text(n, 20)) for n in range(1, 1001)
    ]
    docs = documents(scaled_down, rows)
    blocks_df = mix_sources(
        docs, assign_cyclic_weights(docs, (1,)), MixConfig(volume=1.0)
    ).blocks()
    token_counts = Counter(
        token for block in blocks_df.collect() for token in block.tokens
    )
    assert token_counts == Counter(word for _, text in rows for word in text.split())
    blocks_df.explain()
    assert "Join(skew=true) [key" in capsys.readouterr().out


def test_job_meets_all_source_targets(spark, shared):
    _, sizes, targets, sampled_counts = zip(*totals(queries.source_mix(spark, shared)))
    assert sampled_counts == pytest.approx(targets, abs=0.5)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
