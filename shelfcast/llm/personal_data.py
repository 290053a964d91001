"""Detect and redact PII with regex patterns and a skip-chain conditional random field (CRF).

Patterns match email addresses, IP addresses, card numbers and phone numbers. The CRF adds names,
secrets, and numbers that the patterns miss because another number follows. Its skip edges
propagate a label from a mention with strong context to other mentions in the same text.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import slice_by_bytes, to_struct_array, text_udf
from shelfcast.llm.columns import sanitize_utf8_text
from shelfcast.llm.frames import CheckpointScope, sample_by_hash
from shelfcast.llm.patterns import (
    SECRET_ASSIGNMENT_PATTERN,
    PII_PREFILTER,
    STRICT_PII_PATTERNS,
    Span,
    find_pattern_spans,
    find_rule_spans,
)
from shelfcast.llm.skip_chain import (
    EDGE_TYPES,
    LABELS,
    PUNCTUATION,
    SkipChainGraph,
    prior_weights,
)

SPANS_SCHEMA = "array<struct<kind string, start long, end long, by_pattern boolean>>"
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
SHARD_ROWS = 512
STEP_BYTES = 64 << 10
LEARNING_RATE = 0.3
PRIOR_REGULARIZATION = 0.01


def find_personal_data(
    docs: DataFrame, weights: np.ndarray, redact: bool = False
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and ``settled`` per row, plus ``redacted`` if ``redact``.

    ``weights`` come from :func:`fit_tagger`. Spans have ``kind``, ``start``, ``end`` and
    ``by_pattern`` fields and are sorted by start. Pattern spans are always retained, and model
    spans never overlap them. ``settled`` indicates whether message passing converged for the text.

    Null and empty texts have no spans and are redacted to an empty string. Rows are tagged
    independently, including duplicates, and IDs are passed through unchanged. Empty input returns
    no rows. Other columns are ignored.
    """
    schema = f"spans {SPANS_SCHEMA}, settled boolean" + (
        ", redacted string" if redact else ""
    )
    tagged = text_udf(partial(_tag, weights=weights, redact=redact), schema)("text")
    return docs.select("doc_id", tagged.alias("found")).select("doc_id", "found.*")


def fit_tagger(
    docs: DataFrame,
    spans: Column | None = None,
    sample_rows: int = 4096,
    rounds: int = 2,
) -> np.ndarray:
    """Fit the CRF weights on at most ``sample_rows`` distinct texts, sampled by hash.

    ``spans`` holds annotations as an array of ``kind``, ``start`` and ``end`` structs. If omitted,
    texts are annotated by :func:`~shelfcast.llm.patterns.find_rule_spans`. Each shard maximizes the
    likelihood with AdaGrad in its own task, and the updates are averaged after each round. PII
    kinds absent from the sample keep their prior weights. Empty input returns the prior weights.
    """
    weights = prior_weights()
    annotation_cols = [] if spans is None else [spans.alias("spans")]
    with CheckpointScope() as checkpoints:
        texts = docs.select(
            F.xxhash64("text").alias("lot"), sanitize_utf8_text(), *annotation_cols
        )
        sample = checkpoints.table(sample_by_hash(texts, sample_rows))
        n_shards = ceil(sample.count() / SHARD_ROWS)
        if not n_shards:
            return weights
        sample = sample.withColumn("shard", F.pmod("lot", F.lit(n_shards)))
        if spans is None:
            annotations = text_udf(_annotate, SPANS_SCHEMA)("text")
            sample = checkpoints.table(
                sample.repartition(n_shards).withColumn("spans", annotations)
            )
        observed_kinds = sample.select(F.explode("spans.kind").alias("kind")).distinct()
        kinds = {
            row.kind
            for row in observed_kinds.filter(F.col("kind").isin(*LABELS)).collect()
        }
        for _ in range(rounds):
            weights = _train_round(sample, weights, kinds)
    return weights


def _train_round(
    sample: DataFrame, initial_weights: np.ndarray, kinds: set[str]
) -> np.ndarray:
    """Train one pass per shard and average the updates, weighted by summed squared gradients.

    A shard therefore contributes only to the weights that it updated.
    """
    prior = prior_weights()
    label_penalties = np.array(
        [0.0] + [0.0 if label in kinds else -1e3 for label in LABELS[1:]]
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        texts = shard["text"].combine_chunks().fill_null("")
        weights = initial_weights.copy()
        grad_sq_sum = 0.0
        for row_slice in slice_by_bytes(texts, most_bytes=STEP_BYTES):
            graph, _ = _build_graph_and_spans(texts[row_slice])
            annotations = [
                [
                    Span(s["kind"], s["start"], s["end"])
                    for s in spans or []
                    if s["kind"] in kinds
                ]
                for spans in shard["spans"][row_slice].to_pylist()
            ]
            gradient = graph.gradient(
                weights, graph.labels_of(annotations), label_penalties
            )
            gradient -= PRIOR_REGULARIZATION * (weights - prior)
            grad_sq_sum = grad_sq_sum + gradient**2
            weights += LEARNING_RATE * gradient / np.sqrt(1.0 + grad_sq_sum)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "move": [weights - initial_weights],
                "say": [grad_sq_sum],
            }
        )

    schema = "shard long, move array<double>, say array<double>"
    updates = sorted(
        sample.groupBy("shard").applyInArrow(train_shard, schema).collect()
    )
    averaging_weights = (
        np.array([update.say for update in updates]) + np.finfo(float).eps
    )
    return initial_weights + np.average(
        [update.move for update in updates], axis=0, weights=averaging_weights
    )


def _annotate(texts: pa.Array) -> pa.Array:
    spans = [
        [(*span, True) for span in find_rule_spans(text)] for text in texts.to_pylist()
    ]
    return pa.array(spans, pa.list_(SPAN_TYPE))


def _build_graph_and_spans(texts: pa.Array) -> tuple[SkipChainGraph, list[list[Span]]]:
    """Return the CRF graph and pattern spans. The graph also uses strict matches as evidence."""
    candidates = pc.if_else(
        pc.match_substring_regex(texts, PII_PREFILTER.pattern), texts, ""
    ).to_pylist()
    pattern_spans = [find_pattern_spans(text) for text in candidates]
    evidence = [
        find_pattern_spans(text, STRICT_PII_PATTERNS) + spans
        for text, spans in zip(candidates, pattern_spans)
    ]
    return SkipChainGraph(texts, evidence), pattern_spans


def _tag(texts: pa.Array, weights: np.ndarray, redact: bool) -> pa.Array:
    graph, pattern_spans = _build_graph_and_spans(texts)
    beliefs = graph.propagate(weights)
    strings = texts.to_pylist()
    labels = np.where(
        graph.labels_of(pattern_spans) > 0, 0, beliefs.nodes.argmax(axis=1)
    )

    spans = [[(*span, True) for span in text_spans] for text_spans in pattern_spans]
    is_joined_edge = graph.kinds == EDGE_TYPES.index("joined")
    continues_span = np.zeros(len(labels), bool)
    continues_span[graph.heads[is_joined_edge]] = (
        labels[graph.heads[is_joined_edge]] == labels[graph.tails[is_joined_edge]]
    )
    first_nodes = np.flatnonzero((labels > 0) & ~continues_span)
    last_nodes = np.flatnonzero((labels > 0) & ~np.roll(continues_span, -1))
    model_spans = zip(
        graph.owners[first_nodes],
        labels[first_nodes],
        graph.starts[first_nodes],
        graph.ends[last_nodes],
    )
    for text_idx, label, start, end in (
        *model_spans,
        *graph.plain_repeats(weights, labels),
    ):
        spans[text_idx].append(
            (LABELS[label], *_trim_span(strings[text_idx], int(start), int(end)), False)
        )
    for text_spans in spans:
        text_spans.sort(key=lambda span: span[1])

    fields = {
        "spans": pa.array(spans, pa.list_(SPAN_TYPE)),
        "settled": np.bincount(graph.owners[beliefs.restless], minlength=len(texts))
        == 0,
    }
    if redact:
        fields["redacted"] = pa.array(map(_redact_spans, strings, spans), pa.string())
    return to_struct_array(**fields)


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Return span offsets without outer punctuation, a possessive or a ``password=`` prefix."""
    right_trimmed = regex.sub(
        r"(?<=\p{L})['’]s$", "", text[start:end].rstrip(PUNCTUATION)
    )
    trimmed = regex.sub(
        rf"^\S*?{SECRET_ASSIGNMENT_PATTERN}(?=\S)", "", right_trimmed
    ).lstrip(PUNCTUATION)
    return start + len(right_trimmed) - len(trimmed), start + len(right_trimmed)


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in spans:
        if start >= offset:
            parts.append(f"{text[offset:start]}[{kind.upper()}]")
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
