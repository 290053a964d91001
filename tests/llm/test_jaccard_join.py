import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import frames, jaccard_join, prefixes, queries
from shelfcast.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_pairs,
)
from shelfcast.llm.prefixes import SimilarityConfig
from shelfcast.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import LONG_TEXT, documents, tokenize_lowercase, random_text
from tests.support import assert_same_rows, collect_sorted, run_sql


def make_near_duplicate_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts from a small vocabulary, mostly by lightly editing earlier texts."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        new_words = rng.choices("abcdefgH", k=rng.choice([1, 3, 6, 9, 20, 36, 70, 150]))
        words = rng.choice(texts).split() if texts and rng.random() < 0.9 else new_words
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcXY", k=rng.randint(0, 2)
            )
        texts.append(" ".join(words))
    return texts


def brute_force_similar_pairs(
    texts: list[str], similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    def get_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return {tuple(words[start : start + similarity.width]) for start in starts}

    pairs = combinations(
        enumerate(get_shingles(tokenize_lowercase(text)) for text in texts), 2
    )
    threshold = similarity.percent
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold * len(a | b)
    }


@pytest.mark.parametrize("percent", [50, 67, 80, 90, 100])
@pytest.mark.parametrize("levels", [[0], [3], [9], [0, 2, 5, 9, 12]])
def test_similar_pairs_share_signature_and_pass_overlap_bound_for_any_frequency_class(
    percent, levels
):
    texts = make_near_duplicate_texts(percent, 200)
    similarity = SimilarityConfig(3, percent)
    frequency_classes = np.resize(
        np.array(levels, np.uint8).repeat(999), prefixes.GRADE_SLOTS
    )
    profiles = prefixes.build_profiles(
        pa.array(texts), similarity, frequency_classes
    ).to_pylist()
    bounds = [
        {p["signature"]: t["size"] - p["missed"] for p in t["postings"]}
        for t in profiles
    ]
    for i, j in brute_force_similar_pairs(texts, similarity):
        max_overlap = max(
            min(bounds[i][key], bounds[j][key])
            for key in bounds[i].keys() & bounds[j].keys()
        )
        assert max_overlap * (100 + percent) >= percent * (
            profiles[i]["size"] + profiles[j]["size"]
        )


def test_posting_count_is_linear_for_long_text_with_frequent_shingles():
    frequency_classes = np.full(prefixes.GRADE_SLOTS, 9, np.uint8)
    (profile,) = prefixes.build_profiles(
        pa.array([LONG_TEXT]), SimilarityConfig(3, 90), frequency_classes
    )
    assert len(profile["postings"]) < 2 * profile["size"].as_py()


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(2, 70)]
)
def test_pairs_and_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "TILE", 8)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts(similarity.percent, 400)
    docs = documents(spark, enumerate(texts))
    edges = brute_force_similar_pairs(texts, similarity)

    pairs_df, members_df = jaccard_pairs(docs, similarity)
    text_ids = dict(members_df.collect())
    expected_pairs = {
        tuple(sorted([text_ids[i], text_ids[j]]))
        for i, j in edges
        if texts[i] != texts[j]
    }
    assert collect_sorted(pairs_df, "left_text right_text") == sorted(expected_pairs)

    component_ids = list(range(len(texts)))
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    assert collect_sorted(jaccard_groups(docs, similarity), "doc_id component_id") == [
        *enumerate(component_ids)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_text(1, 12),
        random_text(1, 11).upper(),
        random_text(2, 11),
        random_text(2, 10),
        "É a",
        "é a",
        "é  A",
    ]
    groups_df = jaccard_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 90)
    )
    assert [row[1] for row in collect_sorted(groups_df, "doc_id component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_groups_and_deduplicates_edge_case_rows(odd):
    assert collect_sorted(
        jaccard_groups(odd), "doc_id n_shingles component_id component_size"
    ) == [
        (None, 0, None, 1),
        (None, 56, None, 1),
        (1, 66, 1, 1),
        (1, 76, 1, 3),
        (1, 76, 1, 3),
        (2, 76, 1, 3),
        (4, 0, 4, 1),
        (5, 0, 5, 1),
        (6, 2, 6, 1),
        (7, 59_996, 7, 1),
        (8, 1, 8, 1),
    ]
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        1,
        4,
        5,
        6,
        7,
        8,
    ]


def test_empty_input_has_no_groups(nothing):
    assert jaccard_groups(nothing).isEmpty()


def test_job_matches_reference_sql(spark, shared):
    groups = queries.near_duplicate_groups(spark, shared).toArrow()
    assert_same_rows(groups, run_sql(shared, NEAR_DUPLICATE_GROUPS_SQL))
