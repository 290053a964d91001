import zlib
from collections import Counter
from math import exp, isfinite, log, log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import lm_scoring, queries
from shelfcast.llm.lattice import Lattice
from shelfcast.llm.lm_scoring import load_vocabulary, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tokenize_lowercase
from tests.support import collect_sorted

TINY_LATTICE = Lattice(
    {b" a": 4, b"a": 3, b"b": 3, b"ab": 2, b" ab": 1, b"bab": 1, "é".encode(): 1}
)
PIECE_PROBS = dict(zip(TINY_LATTICE.pieces, np.exp(TINY_LATTICE.log_probs)))


def segmentations(suffix: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in PIECE_PROBS if suffix.startswith(piece)]
    return (
        [[p, *tail] for p in prefixes for tail in segmentations(suffix[len(p) :])]
        if suffix
        else [[]]
    )


def marginal(word: str) -> float:
    return sum(
        prod(map(PIECE_PROBS.get, pieces))
        for pieces in segmentations(f" {word}".encode())
    )


def test_score_marginalizes_over_all_segmentations(spark):
    texts = ["abab A", "babab é ž", "", None]
    scored_df = score_documents(
        documents(spark, enumerate(texts)), TINY_LATTICE, passes=0
    )
    expected = [
        log10(prod(map(marginal, tokenize_lowercase(text))) * exp(TINY_LATTICE.log_end))
        for text in texts
    ]
    assert [
        score for _, score in collect_sorted(scored_df, "doc_id score")
    ] == pytest.approx(expected)
    assert np.exp(TINY_LATTICE.log_probs).sum() == pytest.approx(1)


def test_expected_counts_weight_segmentations_by_posterior_probability():
    word_counts = {"abab": 3, "bé": 2}
    expected = Counter()
    for word, frequency in word_counts.items():
        for pieces in segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    frequency * prod(map(PIECE_PROBS.get, pieces)) / marginal(word)
                )
    counts = TINY_LATTICE.expected_counts(
        pa.array(list(word_counts)), np.array([*word_counts.values()])
    )
    assert counts == pytest.approx([expected[piece] for piece in TINY_LATTICE.pieces])


def test_low_probability_word_does_not_underflow():
    (score,) = TINY_LATTICE.log_marginals(pa.array(["z" * 2000]))
    assert score == pytest.approx(
        log(PIECE_PROBS[b" "]) + 2000 * log(PIECE_PROBS[b"z"])
    )


@pytest.mark.parametrize("frequent_bytes", [1, 1_000_000, lm_scoring.FREQUENT_BYTES])
def test_edge_case_rows_match_reference_token_counts(odd, monkeypatch, frequent_bytes):
    monkeypatch.setattr(lm_scoring, "FREQUENT_BYTES", frequent_bytes)
    tokenized_docs = [
        (doc_id, [*tokenize_lowercase(text), " "])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in (2, 6)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for _, tokens in tokenized_docs
    )
    scored_df = score_documents(odd, TINY_LATTICE, F.col("doc_id").isin(2, 6), passes=1)
    actual = np.array(
        collect_sorted(scored_df, "n_tokens n_known train_tokens base_score score")
    )
    assert actual[:, :4] == pytest.approx(np.array(expected), rel=1e-9)
    assert all(isfinite(score) and score < 0 for score in actual[:, 4])


def test_empty_input_has_no_scores(nothing):
    assert score_documents(nothing, TINY_LATTICE).count() == 0


def test_adaptation_improves_held_out_scores(spark, shared):
    adapted_pdf = queries.lattice_scores(spark, shared).where("held_out").toPandas()
    baseline_df = score_documents(
        queries.table(spark, shared, "documents"), load_vocabulary(), passes=0
    )
    merged_pdf = adapted_pdf.merge(
        baseline_df.toPandas(), on="doc_id", suffixes=("", "_given")
    )
    assert {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in merged_pdf.doc_id} == {1}
    assert (merged_pdf.score > merged_pdf.score_given).mean() > 0.99
