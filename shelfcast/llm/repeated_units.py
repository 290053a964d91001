"""Corpus-wide text deduplication by hashing lines or paragraphs.

Units are compared by a 64-bit hash of their normalised words (lowercase letters and digits only).
Hashes are grouped across the corpus, the first occurrence is kept, and the others are removed.
Short lines can repeat by chance, so they are deduplicated only if enough documents contain them. A
line without letters or digits, such as ``* * *``, counts as short and is compared by its symbols.

Line hashes miss passages copied into the middle of a line, so selected word n-grams are units too.
They are chosen by content (winnowing: Schleimer, Wilkerson and Aiken, 2003), which guarantees that
copies of a long passage share fingerprints regardless of their position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    RollingHasher,
    TokenizedTexts,
    mark_run_starts,
    to_list_array,
    slice_by_bytes,
    to_struct_array,
    text_udf,
)
from shelfcast.llm.columns import sanitize_utf8_text, hash_columns
from shelfcast.llm.frames import CheckpointScope, with_row_id
from shelfcast.sources.folders import materialized

# Minimum number of line feeds between two words that ends a unit of each kind.
MIN_LINE_BREAKS = {"line": 1, "paragraph": 2}
SPANS_SCHEMA = "array<struct<start int, end int>>"
OCCURRENCES_SCHEMA = (
    "array<struct<digest long, start int, end int, short boolean, first boolean>>"
)
UNITS_SCHEMA = f"occurrences {OCCURRENCES_SCHEMA}, repeats {SPANS_SCHEMA}"


@dataclass(frozen=True)
class UnitConfig:
    """Granularity and thresholds for deduplication."""

    kind: str = "line"
    least_words: int = 5  # shorter lines and paragraphs may repeat by chance
    passage_words: int | None = (
        50  # duplicates this long are found at any position; None disables
    )
    least_documents: int = (
        5  # a short unit in this many documents is treated as boilerplate
    )

    def __post_init__(self) -> None:
        if self.kind not in MIN_LINE_BREAKS or (
            self.passage_words is not None and self.passage_words < 2
        ):
            raise ValueError(
                f"the kind must be in {list(MIN_LINE_BREAKS)}, a passage two words, not {self}"
            )


def deduplicate_units(
    docs: DataFrame, config: UnitConfig = UnitConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``removed`` spans and their sizes.

    The spans are offsets into the original text and include the whitespace after each unit. Up
    to half of ``passage_words`` may remain at either end of a passage inside a line.
    ``removed_chars`` is the total span length. ``n_passages`` counts spans of at least half of
    ``passage_words`` words, which distinguishes copied passages from headers and footers.

    Occurrences are ordered by the ``rank`` column (nulls last), then by document hash, then by
    position. Rows with the same id and text are collapsed into one. Null and empty texts are
    unchanged, and empty input returns no rows. Other columns are ignored.
    """
    doc_key = hash_columns("doc_id", "text").alias("key")
    units_col = text_udf(lambda texts: _extract_units(texts, config), UNITS_SCHEMA)(
        "text"
    ).alias("units")
    with CheckpointScope() as scope:
        units_df = docs.select(doc_key, F.col(rank).alias("rank"), units_col).select(
            "key", "rank", "units.*"
        )
        spans_df = materialized(
            _find_duplicate_spans(
                scope.table(with_row_id(units_df, "row")), config, scope
            )
        )

    texts_df = (
        docs.select(doc_key, "doc_id", "text")
        .dropDuplicates(["key"])
        .join(spans_df, "key", "left")
    )
    result_schema = f"text string, removed {SPANS_SCHEMA}, words array<long>"
    result_col = F.arrow_udf(_remove_spans_batch, result_schema).asNondeterministic()(
        sanitize_utf8_text(), "cuts"
    )
    cleaned_df = texts_df.select("doc_id", result_col.alias("cut")).select(
        "doc_id", "cut.*"
    )
    zero = F.lit(0).cast("long")
    min_passage_words = (config.passage_words or UnitConfig.passage_words) // 2
    metrics = {
        "removed_chars": F.aggregate(
            "removed", zero, lambda acc, span: acc + span.end - span.start
        ),
        "n_passages": F.size(
            F.filter("words", lambda n_words: n_words >= min_passage_words)
        ),
    }
    return cleaned_df.withColumns(metrics).drop("words")


def _find_duplicate_spans(
    units_df: DataFrame, config: UnitConfig, scope: CheckpointScope
) -> DataFrame:
    """Return the spans to remove per ``key``: duplicates within it or of earlier documents."""
    occurrences_df = units_df.select("row", F.inline("occurrences"))
    duplicate_digests_df = (
        occurrences_df.groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .select("digest")
    )
    sort_key = F.struct(F.col("rank").isNull().alias("unranked"), "rank", "key", "row")
    sort_keys_df = (
        units_df.groupBy("key")
        .agg(F.min(sort_key).alias("place"))
        .select("place", "place.row")
    )
    candidates_df = scope.table(
        scope.join_back(occurrences_df, duplicate_digests_df, "digest").join(
            sort_keys_df, "row"
        )
    )

    digest_stats_df = candidates_df.groupBy("digest").agg(
        F.min("place")["row"].alias("earliest"),
        (F.count_if("first") >= config.least_documents).alias("common"),
    )
    eligible_df = scope.join_back(candidates_df, digest_stats_df, "digest").filter(
        "common OR NOT short"
    )
    duplicates_df = eligible_df.filter("row != earliest OR NOT first")
    spans_df = duplicates_df.select("place.key", "start", "end").union(
        units_df.select("key", F.inline("repeats"))
    )
    return spans_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )


def _extract_units(texts: pa.Array, config: UnitConfig) -> pa.Array:
    """Return each text's first occurrence per digest and its duplicate spans, as ``UNITS_SCHEMA``.

    Removing a short unit depends on corpus-wide counts, so all of its occurrences are returned.
    """
    tokens = TokenizedTexts.of(texts)
    words = tokens.normalised()
    hasher = RollingHasher(words)
    extracted = [_extract_delimited_units(tokens, words, hasher, config)]
    if config.passage_words:
        extracted.append(
            _extract_winnowed_units(words, hasher, config.passage_words // 2)
        )
    text_indices, digests, starts, ends, is_short = (
        np.concatenate(parts) for parts in zip(*extracted)
    )

    order = np.lexsort((-ends, starts, digests, text_indices))
    text_indices = text_indices[order]
    digests = digests[order].view(np.int64)
    starts = starts[order].astype(np.int32)
    ends = ends[order].astype(np.int32)
    is_first = mark_run_starts(text_indices, digests)
    group_ids = np.cumsum(is_first) - 1
    is_short = (np.bincount(group_ids, ~is_short[order]) == 0)[group_ids]
    # Clip duplicates that overlap their first occurrence, as in "ha ha ha ...", to keep it intact.
    clipped_starts = np.maximum(starts, ends[is_first][group_ids] + 1)
    is_duplicate = (clipped_starts < ends) & ~is_short
    is_candidate = is_first | is_short
    occurrences = to_struct_array(
        digest=digests, start=starts, end=ends, short=is_short, first=is_first
    )
    return to_struct_array(
        occurrences=to_list_array(
            occurrences.filter(is_candidate), text_indices[is_candidate], len(texts)
        ),
        repeats=_merge_overlapping_spans(
            text_indices[is_duplicate],
            clipped_starts[is_duplicate],
            ends[is_duplicate],
            len(texts),
        ),
    )


def _extract_delimited_units(
    tokens: TokenizedTexts,
    words: TokenizedTexts,
    hasher: RollingHasher,
    config: UnitConfig,
) -> tuple:
    """Return the text index, digest, start, end and short flag of each line or paragraph.

    Spans include symbol-only tokens.
    """
    is_unit_start = mark_run_starts(tokens.owners) | (
        np.diff(tokens.lines, prepend=0) >= MIN_LINE_BREAKS[config.kind]
    )
    text_indices = tokens.owners[is_unit_start]
    starts = tokens.starts[is_unit_start]
    ends = tokens.ends[np.roll(is_unit_start, -1)]
    word_offsets = np.searchsorted(
        (words.owners << 32) + words.starts, (text_indices << 32) + starts
    )
    word_counts = np.diff(word_offsets, append=len(words.codes))
    digests = hasher.between(word_offsets, word_offsets + word_counts)
    is_symbol_only = word_counts == 0
    if is_symbol_only.any():
        bounds = np.append(np.flatnonzero(is_unit_start), len(is_unit_start))
        digests[is_symbol_only] = RollingHasher(tokens).between(
            bounds[:-1][is_symbol_only], bounds[1:][is_symbol_only]
        )
    return text_indices, digests, starts, ends, word_counts < config.least_words


def _extract_winnowed_units(
    words: TokenizedTexts, hasher: RollingHasher, width: int
) -> tuple:
    """Select the ``width``-word n-gram with the smallest digest per window of ``width`` n-grams."""
    digests = hasher.of_width(width)
    positions = np.arange(len(digests))
    within_text = words.owners[positions] == words.owners[positions + width - 1]
    sentinel = np.iinfo(np.int64).max
    sort_keys = np.where(
        within_text, (digests >> 34 << 32).astype(int) + positions, sentinel
    )
    minima = np.pad(sort_keys, width, constant_values=sentinel)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    first_indices = minima[mark_run_starts(minima) & (minima != sentinel)] & (2**32 - 1)
    last_indices = first_indices + width - 1
    is_short = np.zeros(len(first_indices), bool)
    return (
        words.owners[first_indices],
        digests[first_indices],
        words.starts[first_indices],
        words.ends[last_indices],
        is_short,
    )


def _merge_overlapping_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """Sort each text's spans, merge overlaps and return them as ``SPANS_SCHEMA``."""
    order = np.lexsort((starts, text_indices))
    text_indices = text_indices[order]
    starts = starts[order]
    running_max_end = np.maximum.accumulate((text_indices << 32) + ends[order]).astype(
        np.int32
    )
    is_span_start = mark_run_starts(text_indices) | (
        starts > np.roll(running_max_end, 1)
    )
    spans = to_struct_array(
        start=starts[is_span_start], end=running_max_end[np.roll(is_span_start, -1)]
    )
    return to_list_array(spans, text_indices[is_span_start], n_texts)


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"text": texts.type, "removed": cuts.type, "words": pa.list_(pa.int64())}
    )
    results = []
    for row_slice in slice_by_bytes(texts):
        text_indices = np.repeat(
            np.arange(len(cuts[row_slice])),
            cuts[row_slice].value_lengths().fill_null(0),
        )
        starts, ends = (
            field.to_numpy() for field in cuts[row_slice].flatten().flatten()
        )
        spans = _merge_overlapping_spans(
            text_indices, starts, ends, len(cuts[row_slice])
        ).to_pylist()
        results.append(
            pa.array(
                map(_remove_spans, texts[row_slice].to_pylist(), spans), result_type
            )
        )
    return pa.concat_arrays(results)


def _remove_spans(text: str | None, spans: list[dict[str, int]]) -> tuple:
    segments, removed_spans, cursor = [], [], 0
    for span in spans:
        if not removed_spans or span["start"] > cursor:
            segments.append(text[cursor : span["start"]])
            removed_spans.append(span)
        cursor = max(cursor, span["end"])
        while cursor < len(text) and text[cursor] in " \t\n\v\f\r":
            cursor += 1
        removed_spans[-1]["end"] = cursor
    word_counts = [
        len(text[span["start"] : span["end"]].encode().split())
        for span in removed_spans
    ]
    return (
        "".join(segments) + text[cursor:] if spans else text,
        removed_spans,
        word_counts,
    )
