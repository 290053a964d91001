"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.patterns import find_pattern_spans
from shelfcast.llm.personal_data import find_personal_data, fit_tagger
from shelfcast.llm.skip_chain import (
    EDGE_TYPES,
    LABELS,
    N_WEIGHTS,
    SkipChainGraph,
    potentials,
    prior_weights,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = re.findall("[0-9]", matched_text)
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid_match(k, m[0])),
        key=lambda s: s[1],
    )


def redacted(spark, weights, *texts: str) -> list[str]:
    redacted_df = find_personal_data(
        documents(spark, enumerate(texts)), weights, redact=True
    )
    return [
        text
        for _, text in collect_sorted(redacted_df.filter("settled"), "doc_id redacted")
    ]


@pytest.fixture(scope="module")
def weights(spark, shared):
    return fit_tagger(queries.table(spark, shared, "documents"))


FRAGMENTS = [
    *"a@.+-() \né",
    "0",
    "0000",
    "256",
    "1.2",
    ".3.4",
    "b@c.d",
    "4111 1111 1111 1111",
]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def brute_force_scores(graph: SkipChainGraph, weights: np.ndarray) -> np.ndarray:
    """Return the score of every label assignment as an array with one axis per node."""
    unary, pairwise = potentials(weights)
    node_scores = sum(unary[feature, graph.shapes] for feature in graph.features)
    labels = np.array(list(product(range(len(LABELS)), repeat=len(node_scores))))
    scores = node_scores[np.arange(len(node_scores)), labels].sum(axis=1)
    scores += pairwise[graph.kinds, labels[:, graph.tails], labels[:, graph.heads]].sum(
        axis=1
    )
    return scores.reshape([len(LABELS)] * len(node_scores))


@pytest.mark.parametrize(
    "text, n_edges", [("Ann Lee met Ann Roe", 3), ("Ann Lee or Ann Lee", 4)]
)
def test_belief_propagation_approximates_exact_marginals(text, n_edges):
    graph = SkipChainGraph(pa.array([text]), [[]])
    weights = np.random.default_rng(1).normal(0, 0.5, N_WEIGHTS)
    joint = np.exp(brute_force_scores(graph, weights))
    beliefs = np.exp(graph.propagate(weights).nodes)
    assert len(graph.kinds) == n_edges
    for node, belief in enumerate(beliefs):
        marginal = np.moveaxis(joint, node, 0).reshape(len(LABELS), -1).sum(axis=1)
        assert belief / belief.sum() == pytest.approx(
            marginal / marginal.sum(), abs=0.02
        )


def test_gradient_matches_finite_difference_of_exact_log_likelihood():
    graph = SkipChainGraph(pa.array(["Ann Lee met Ann"]), [[]])
    labels = (5, 0, 5)
    weights = np.random.default_rng(2).normal(0, 0.5, N_WEIGHTS)

    def log_likelihood(params: np.ndarray) -> float:
        scores = brute_force_scores(graph, params)
        return scores[labels] - np.log(np.exp(scores).sum())

    gradient = graph.gradient(weights, np.array(labels), np.zeros(len(LABELS)))
    finite_difference = (
        log_likelihood(weights + 1e-6 * gradient) - log_likelihood(weights)
    ) / 1e-6
    assert finite_difference == pytest.approx(gradient @ gradient, rel=0.01)


def test_labels_propagate_to_distant_similar_words_only_via_skip_edges(spark, weights):
    filler = random_text(1, 500)
    text = (
        f"we saw Varga {filler} and Dr. Ilse Varga, {filler} took VARGA's pen to Lyon"
    )
    expected = (
        f"we saw [NAME] {filler} and Dr. [NAME], {filler} took [NAME]'s pen to Lyon"
    )
    assert redacted(spark, weights, text, "we saw Varga") == [expected, "we saw Varga"]
    linear_chain_weights = weights.copy()
    potentials(linear_chain_weights)[1][EDGE_TYPES.index("skip")] = 0
    assert redacted(spark, linear_chain_weights, text) == [
        text.replace("Ilse Varga", "[NAME]")
    ]


def test_labels_propagate_to_all_lowercase_occurrences_in_same_document(spark, weights):
    # The password and name are synthetic test data.
    cases = {
        "password=correcthorse or (correcthorse).": "password=[SECRET] or ([SECRET]).",
        "é varga, Dr. Ilse Varga took ilse's pen": "é [NAME], Dr. [NAME] took [NAME]'s pen",
        "pwd=correcthorse"
        + " or correcthorse" * 300: "pwd=[SECRET]"
        + " or [SECRET]" * 300,
        "no cue for correcthorse, Varga or varga": "no cue for correcthorse, Varga or varga",
    }
    for model_weights in (prior_weights(), weights):
        assert redacted(spark, model_weights, *cases) == list(cases.values())


def test_redacts_pattern_matches_and_secrets_without_false_positives(spark, weights):
    cases = {
        "é a.b@mail.example, 10.0.0.1 or +1 (202) 555-0100.": "é [EMAIL], [IP] or [PHONE].",
        "pay 4111-1111-1111-1111 now": "pay [CARD] now",
        'token = "0a1b2c3d4e5f6a7b8c9d" (0a1b2c3d4e5f6a7b8c9d)': 'token = "[SECRET]" ([SECRET])',
        "use password=hunter2222 or hunter2222": "use password=[SECRET] or [SECRET]",
        "Not 4111111111111112 or 1.2.3.999 in May": "Not 4111111111111112 or 1.2.3.999 in May",
        f"{LONG_TEXT} a@b.example": f"{LONG_TEXT} [EMAIL]",
    }
    assert redacted(spark, weights, *cases) == list(cases.values())


def test_tagger_learns_annotated_entities_not_covered_by_rules(spark):
    def make_example(seed: int) -> tuple:
        secret = f"Q{seed}x"
        return (
            seed,
            f"{random_text(seed, 3)} {secret} {random_text(-seed, 400)}",
            [("secret", 18, 20)],
        )

    schema = "doc_id long, text string, marks array<struct<kind string, start long, end long>>"
    annotated_df = spark.createDataFrame(
        [make_example(seed) for seed in range(1, 300)], schema
    )
    unseen_text = make_example(999)[1]
    assert redacted(spark, prior_weights(), unseen_text) == [unseen_text]
    trained_weights = fit_tagger(annotated_df, F.col("marks"))
    assert redacted(spark, trained_weights, unseen_text) == [
        unseen_text.replace("Q999x", "[SECRET]")
    ]


def test_finds_no_personal_data_in_edge_case_rows_or_empty_input(odd, nothing):
    tagged_df = find_personal_data(odd, fit_tagger(odd))
    assert collect_sorted(tagged_df, "spans settled") == [([], True)] * len(
        EDGE_CASE_ROWS
    )
    assert np.array_equal(fit_tagger(nothing), prior_weights())
    assert find_personal_data(nothing, prior_weights()).isEmpty()
    null_text_df = odd.filter("text IS NULL")
    assert collect_sorted(
        find_personal_data(null_text_df, fit_tagger(null_text_df)), "spans"
    ) == [([],)]


def test_job_hashes_pattern_spans_and_does_not_tag_plain_prose(spark, shared):
    texts = dict(
        queries.table(spark, shared, "documents").select("doc_id", "text").collect()
    )
    for row in queries.personal_data_spans(spark, shared).collect():
        spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]|AKIA", texts[row.doc_id])


def test_redacts_phone_and_card_numbers_adjacent_to_other_numbers(spark):
    # All numbers are synthetic; the card is the standard test number that passes the Luhn check.
    expected = {
        "call +1 (202) 555-0143 192.0.2.173 now": "call [PHONE] [IP] now",
        "pay 4111 1111 1111 1111 12/29, thanks": "pay [CARD] 12/29, thanks",
        "order 1234567890123456 4111111111111111.": "order 1234567890123456 [CARD].",
        "+1 202 555 0143 4111111111111111": "[PHONE] [CARD]",
        "counts 2020 4111 1111 1111 1111 3000": "counts 2020 4111 1111 1111 1111 3000",
    }
    docs_df = documents(spark, enumerate(expected))
    rows = (
        find_personal_data(docs_df, fit_tagger(docs_df), redact=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in rows] == list(expected.values())
    assert [span.kind for row in rows for span in row.spans if span.by_pattern] == [
        "ip"
    ]
