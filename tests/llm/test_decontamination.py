import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import decontamination, queries
from shelfcast.llm.decontamination import (
    MatchConfig,
    PieceIndex,
    closest_passage,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted, run_sql

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 4))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert closest_passage(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 20, 45])
@pytest.mark.parametrize("chunk_words", [1, 5000, decontamination.CHUNK_WORDS])
def test_piece_index_finds_all_matches_within_edit_threshold(
    monkeypatch, percent, chunk_words
):
    monkeypatch.setattr(decontamination, "CHUNK_WORDS", chunk_words)
    rng = random.Random(percent)
    items = [rng.choices("abc", k=rng.randint(1, 14)) for _ in range(30)]
    texts = [rng.choices("abcd", k=rng.randint(0, 50)) for _ in range(60)]
    index = PieceIndex(np.arange(len(items)), pa.array(map(" ".join, items)), percent)
    for text, matches in zip(
        texts, index.matches(pa.array(map(" ".join, texts))).to_pylist()
    ):
        distances = {
            i: reference_edit_distance(item, text)[0] for i, item in enumerate(items)
        }
        expected = {
            i: d for i, d in distances.items() if 100 * d <= percent * len(items[i])
        }
        assert {match["item"]: match["distance"] for match in matches} == expected


def test_shared_template_alone_does_not_trigger_verification(monkeypatch):
    template = "Which of the following statements is true?"
    verify_spy = Mock(wraps=closest_passage)
    monkeypatch.setattr(decontamination, "closest_passage", verify_spy)
    items = [f"{template} {random_text(i, 30)}" for i in range(2000)]
    texts = [f"{template} {random_text(3000 + i, 40)}" for i in range(50)] + [items[7]]
    matches = PieceIndex(np.arange(len(items)), pa.array(items), 20).matches(
        pa.array(texts)
    )
    assert [[match["item"] for match in row] for row in matches.to_pylist()] == 50 * [
        []
    ] + [[7]]
    assert verify_spy.call_count == 2


def test_finds_fuzzy_match_with_offsets(spark):
    item = "Which river runs through the old town, and where does it end?"
    edited_item = "WHICH river runs\nthrough the new town and - where it end"
    texts = [
        f"Ünrelated words. {edited_item} More words.",
        "Which river runs by the old mill?",
    ]
    leaks_df = find_contamination(
        documents(spark, enumerate(texts)),
        spark.createDataFrame([(9, item)], ITEM_SCHEMA),
    )
    assert collect_sorted(leaks_df) == [(0, 9, 2, 12, 17, 17 + len(edited_item))]


@pytest.mark.parametrize("block_bytes", [150, MatchConfig.block_bytes])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, odd, block_bytes):
    items = [
        (1, random_text(1, 20)),
        (1, random_text(1, 20)),
        (2, random_text(1, 20)),
        (None, random_text(3, 20)),
    ]
    items += [(3, LONG_TEXT[-119:]), (4, None), (5, ""), (6, "?!")]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    config = MatchConfig(block_bytes=block_bytes)
    expected = [(None, None), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (7, 3)]
    assert (
        collect_sorted(find_contamination(odd, benchmark_df, config), "doc_id item_id")
        == expected
    )
    clean_df = decontaminate(odd, benchmark_df, config)
    assert clean_df.columns == odd.columns
    assert collect_sorted(clean_df, "doc_id") == [(None,), (1,), (4,), (5,), (6,), (8,)]


def test_empty_inputs_have_no_contamination(spark, odd, nothing):
    assert decontaminate(odd, spark.createDataFrame([], ITEM_SCHEMA)).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(
        nothing, spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()


def test_job_finds_all_verbatim_matches(spark, shared):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim = {tuple(row.values()) for row in run_sql(shared, sql).to_pylist()}
    actual = set(
        collect_sorted(queries.benchmark_leaks(spark, shared), "doc_id item_id")
    )
    assert verbatim and verbatim <= actual and len(actual) < 1.5 * len(verbatim)
