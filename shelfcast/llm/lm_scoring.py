"""Score texts by their marginal likelihood under a unigram subword model (Kudo, 2018).

The vocabulary is pretrained and fixed. Each distinct word in the corpus is scored once with the
lattice, and the word scores are then summed per document.
"""

import os
from collections.abc import Iterator, Sequence
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    TokenizedTexts,
    to_list_array,
    slice_by_bytes,
    to_struct_array,
    text_udf,
)
from shelfcast.llm.columns import sanitize_utf8_text
from shelfcast.llm.frames import with_row_id
from shelfcast.llm.lattice import Lattice
from shelfcast.sources.folders import materialized

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Zipf-Mandelbrot offset: the piece of rank r has weight 1 / (r + RANK_OFFSET).
RANK_OFFSET = 10
# Maximum size of the frequent-word lookup table shipped to every task.
FREQUENT_BYTES = 128 << 20


def load_vocabulary(path: str | None = None) -> Lattice:
    """Load a SentencePiece model, by default from the ``TOKENIZER_DIR`` directory.

    Unigram model scores are log probabilities and are used directly. BPE model scores are only
    ranks, so they are converted to probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + RANK_OFFSET)
    else:
        weights = np.exp(scores)
    pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
    return Lattice(dict(zip(pieces, weights)))


def score_documents(
    docs: DataFrame,
    vocabulary: Lattice,
    held_out: Column | None = None,
    passes: int = 2,
) -> DataFrame:
    """Compute the log10 probability of each row's ASCII-lowercased words and EOS token.

    Piece scores are first fitted to the rows that are not ``held_out``, using ``passes`` iterations
    of expectation-maximisation. With zero passes, the vocabulary's original scores are used.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus EOS), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``. ``base_score`` is a baseline from a
    word-level unigram model with add-0.5 smoothing.

    Null or empty text is scored as EOS alone. Duplicate rows are each counted and scored, and ids
    are only passed through. Rows where ``held_out`` is null are used for training. Empty input
    returns no rows, and extra columns are ignored.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    corpus = docs.select("doc_id", is_held_out.alias("held_out"), sanitize_utf8_text())
    word_counts = materialized(_count_words(corpus))
    seen = word_counts.filter(F.col("trained") > 0)
    n_train_docs = corpus.filter(~F.col("held_out")).count()
    n_distinct, n_words = seen.agg(F.count("*"), F.sum("trained")).first()
    n_tokens = (n_words or 0) + n_train_docs
    smoothed_total = n_tokens + 0.5 * (n_distinct + bool(n_train_docs) + 1)

    model = vocabulary
    for _ in range(passes):
        model = vocabulary.refitted(
            np.append(_compute_expected_piece_counts(seen, model), n_train_docs)
        )
    marginal_udf = text_udf(
        lambda words: pa.array(model.log_marginals(words) / log(10)), "double"
    )
    values = {
        "known": F.signum("trained"),
        "base": F.log10((F.col("trained") + 0.5) / smoothed_total),
        "marginal": marginal_udf("word"),
    }
    lexicon = materialized(word_counts.withColumns(values).drop("trained"))
    return _sum_over_words(corpus, lexicon, list(values)).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + log10((n_train_docs + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
        (F.col("marginal") + model.log_end / log(10)).alias("score"),
    )


def _count_words(corpus: DataFrame) -> DataFrame:
    """Count each distinct ``word`` in all rows (``occurrences``) and training rows (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                words = TokenizedTexts.of(pc.ascii_lower(batch["text"][chunk]))
                train_mask = ~batch["held_out"][chunk].to_numpy(zero_copy_only=False)[
                    words.owners
                ]
                occurrences = np.bincount(words.codes)
                train_counts = np.bincount(
                    words.codes[train_mask], minlength=len(occurrences)
                )
                yield pa.record_batch(
                    {"word": words.spellings, "n": occurrences, "m": train_counts}
                )

    partial_counts = corpus.select("text", "held_out").mapInArrow(
        count_partition, "word string, n long, m long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.sum("m").alias("trained")
    )


def _compute_expected_piece_counts(seen: DataFrame, model: Lattice) -> np.ndarray:
    """Sum each piece's expected count in the training words across all partitions (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.pieces))
        for batch in batches:
            counts += model.expected_counts(batch["word"], batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = seen.select("word", "trained").mapInArrow(
        count_partition, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def _sum_over_words(
    corpus: DataFrame, lexicon: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Replace each row's text with ``n_words`` and the sum of each ``values`` column over its words.

    Frequent words use a map-side lookup to avoid shuffling hot keys; the rest are joined. A word is
    frequent if its share of all occurrences exceeds its share of ``FREQUENT_BYTES``, which bounds
    the size of the lookup table for any corpus.
    """
    total_words = lexicon.agg(F.sum("occurrences")).first()[0] or 1
    entry_bytes = F.octet_length("word") + 8 * (len(values) + 1)
    frequent = lexicon.filter(
        F.col("occurrences") / total_words > entry_bytes / FREQUENT_BYTES
    ).toArrow()
    frequent_words = frequent["word"].combine_chunks()
    lookup_tables = {name: np.append(frequent[name].to_numpy(), 0.0) for name in values}

    def sum_frequent_words(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        indices = pc.index_in(words.spellings, value_set=frequent_words)
        indices = indices.fill_null(-1).to_numpy()[words.codes]
        sums = {
            name: np.bincount(words.owners, table[indices], len(texts)).astype(float)
            for name, table in lookup_tables.items()
        }
        missing = np.flatnonzero(indices < 0)
        rare_words = to_list_array(
            words.spellings.take(words.codes[missing]),
            words.owners[missing],
            len(texts),
        )
        return to_struct_array(n_words=np.diff(words.bounds), rare=rare_words, **sums)

    schema = ", ".join(
        ["n_words long", "rare array<string>", *(f"{v} double" for v in values)]
    )
    lookup_results = corpus.withColumn(
        "text", text_udf(sum_frequent_words, schema)("text")
    )
    partial_sums = materialized(
        with_row_id(lookup_results.select("*", "text.*").drop("text"), "row")
    )
    rare_values = partial_sums.select("row", F.explode("rare").alias("word")).join(
        lexicon, "word"
    )
    rare_sums = rare_values.groupBy("row").agg(
        F.struct(*(F.sum(v).alias(v) for v in values)).alias("rest")
    )
    totals = {v: F.col(v) + F.coalesce(F.col("rest")[v], F.lit(0.0)) for v in values}
    return (
        partial_sums.join(rare_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "rare", "rest")
    )
