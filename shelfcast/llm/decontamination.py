"""Detect benchmark contamination in a corpus using word-level fuzzy matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so at least one piece must match
exactly. The corpus is scanned for these pieces, and the window around each hit is verified against
the item with the bit-parallel edit distance of Myers (1999). Words are lowercased and stripped of
non-alphanumeric characters before comparison. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    RollingHasher,
    TokenizedTexts,
    mark_run_starts,
    expand_counts,
    to_list_array,
    to_struct_array,
    text_udf,
)
from shelfcast.llm.columns import sanitize_utf8_text
from shelfcast.llm.frames import with_offsets
from shelfcast.sources.folders import materialized

# Longer pieces are looked up by a prefix of this many words, which still finds every occurrence.
LOOKUP_WORDS = 8
# Approximate number of words in candidate windows that a task processes per chunk.
CHUNK_WORDS = 1 << 20
MATCHES_SCHEMA = (
    "array<struct<item long, distance long, item_words long, start long, end long>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Edit distance tolerance and the size of the benchmark block that a task holds in memory."""

    error_percent: int = (
        20  # word insertions, deletions or substitutions per 100 item words
    )
    block_bytes: int = 16 << 20  # larger benchmarks require one corpus scan per block

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.block_bytes < 1:
            raise ValueError(
                f"the percent must be 0 to 99 and the block positive, not {self}"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``item_id``, the edit ``distance``, ``item_words``, and the ``start``
    and ``end`` of the closest passage (the earliest on ties). Texts and items without words never
    match. Duplicate documents are each reported, items are deduplicated, and null ids are preserved.
    The result is empty if either input is empty. Other columns are ignored.
    """
    items = _index_benchmark_items(benchmark)
    block_matches = (
        docs.select("doc_id", F.inline(matcher))
        for matcher in _build_block_matchers(items, config)
    )
    matches = reduce(lambda acc, df: acc.union(df), map(materialized, block_matches))
    item_lookup = (
        benchmark.select("item_id", sanitize_utf8_text())
        .distinct()
        .join(items, "text")
        .drop("text")
    )
    return matches.join(item_lookup, "item").select(
        "doc_id", "item_id", "distance", "item_words", "start", "end"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would report, preserving all columns."""
    for block_idx, matcher in enumerate(
        _build_block_matchers(_index_benchmark_items(benchmark), config)
    ):
        docs = (materialized(docs) if block_idx else docs).where(F.size(matcher) == 0)
    return docs


def _index_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the benchmark texts and key each one by its cumulative byte offset."""
    texts = (
        benchmark.select(sanitize_utf8_text()).where(F.length("text") > 0).distinct()
    )
    layout_cols = {
        "group": F.lit(0),
        "rank": F.xxhash64("text"),
        "size": F.octet_length("text"),
    }
    indexed = with_offsets(materialized(texts.withColumns(layout_cols)))
    return materialized(indexed.select(F.col("offset").alias("item"), "text"))


def _build_block_matchers(items: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield a ``MATCHES_SCHEMA`` column per block of items, listing their matches in ``text``."""
    max_offset = items.agg(F.max("item")).first()[0] or 0
    block_bytes = config.block_bytes
    for start in range(0, max_offset + 1, block_bytes):
        block = items.where(
            F.col("item").between(start, start + block_bytes - 1)
        ).toArrow()
        texts = block["text"].combine_chunks()
        index = PieceIndex(block["item"].to_numpy(), texts, config.error_percent)
        yield text_udf(index.matches, MATCHES_SCHEMA)("text")


class PieceIndex:
    """A lookup index of the piece hashes and words in one block of benchmark items."""

    def __init__(
        self, item_keys: np.ndarray, texts: pa.Array, error_percent: int
    ) -> None:
        words = TokenizedTexts.of(texts).normalised()
        self.numbers = item_keys
        self.bounds = words.bounds
        self.vocabulary = words.spellings.unique()
        self.symbols = self._symbols(words)
        self.item_symbols = pd.Index(np.unique((words.owners << 32) + self.symbols))
        self.lengths = np.diff(self.bounds)
        self.budgets = self.lengths * error_percent // 100

        items, piece_idx = expand_counts(np.minimum(self.budgets + 1, self.lengths))
        length = self.lengths[items]
        n_pieces = self.budgets[items] + 1
        offsets = piece_idx * length // n_pieces
        widths = np.minimum(
            (piece_idx + 1) * length // n_pieces - offsets, LOOKUP_WORDS
        )
        starts = self.bounds[items] + offsets
        hashes = RollingHasher(words).between(starts, starts + widths)
        self.items, self.offsets = items, offsets
        self.codes, self.known = pd.Index(hashes).factorize()
        self.widths = np.unique(widths).tolist()

    def matches(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts).normalised()
        symbols = self._symbols(words)
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_id, item, window_start, window_end in self._candidates(words, symbols):
            pattern = self.symbols[self.bounds[item] : self.bounds[item + 1]].tolist()
            window = symbols[window_start:window_end].tolist()
            distance, end = closest_passage(pattern, window)
            if distance <= self.budgets[item]:
                _, length = closest_passage(pattern[::-1], window[:end][::-1])
                match = (
                    distance,
                    words.starts[window_start + end - length],
                    words.ends[window_start + end - 1],
                )
                best_matches[text_id, item] = min(
                    match, best_matches.get((text_id, item), match)
                )

        rows = np.array(
            sorted(key + match for key, match in best_matches.items()), int
        ).reshape(-1, 5)
        text_ids, items, distance, start, end = rows.T
        item_keys = self.numbers[items]
        lengths = self.lengths[items]
        records = to_struct_array(
            item=item_keys, distance=distance, item_words=lengths, start=start, end=end
        )
        return to_list_array(records, text_ids, len(texts))

    def _symbols(self, words: TokenizedTexts) -> np.ndarray:
        vocab_idx = pc.index_in(words.spellings, value_set=self.vocabulary)
        return vocab_idx.fill_null(-1).to_numpy()[words.codes]

    def _candidates(
        self, words: TokenizedTexts, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield windows that share enough words with their item, in any order, to be a match."""
        for pieces, positions in self._hits(words):
            text_ids, items, starts, ends = self._windows(words, pieces, positions)
            window_ids, offsets = expand_counts(ends - starts)
            lookup_keys = (items[window_ids] << 32) + symbols[
                starts[window_ids] + offsets
            ]
            overlap = np.bincount(
                window_ids, self.item_symbols.get_indexer(lookup_keys) >= 0, len(items)
            )
            is_candidate = overlap >= self.lengths[items] - self.budgets[items]
            yield from zip(
                text_ids[is_candidate],
                items[is_candidate],
                starts[is_candidate],
                ends[is_candidate],
            )

    def _hits(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching pieces and their word positions, in chunks that never split an item.

        Items generated from the same template share pieces, so hits can far outnumber words.
        """
        hasher = RollingHasher(words)
        positions = [np.empty(0, int)]
        codes = [np.empty(0, int)]
        for width in self.widths:
            ngram_codes = self.known.get_indexer(hasher.of_width(width))
            positions.append(np.flatnonzero(ngram_codes >= 0))
            codes.append(ngram_codes[positions[-1]])
        codes = np.concatenate(codes)
        positions = np.concatenate(positions)[np.argsort(codes)]
        counts = np.bincount(codes, minlength=len(self.known))
        hit_offsets = np.cumsum(counts) - counts
        n_hits = counts[self.codes]

        pieces = np.flatnonzero(n_hits)
        costs = n_hits[pieces] * self.lengths[self.items[pieces]]
        item_starts = np.flatnonzero(mark_run_starts(self.items[pieces]))
        chunk_starts = item_starts[
            mark_run_starts((np.cumsum(costs) - costs)[item_starts] // CHUNK_WORDS)
        ]
        for chunk in np.split(pieces, chunk_starts[1:]):
            piece_idx, hit_idx = expand_counts(n_hits[chunk])
            yield chunk[piece_idx], positions[
                hit_offsets[self.codes[chunk[piece_idx]]] + hit_idx
            ]

    def _windows(
        self, words: TokenizedTexts, pieces: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Return the text, item, start and end of the window around each hit, merging overlaps."""
        text_ids = words.owners[positions]
        items = self.items[pieces]
        bounds = words.bounds
        aligned_starts = positions - self.offsets[pieces]
        max_edits = self.budgets[items]
        starts = np.maximum(aligned_starts - max_edits, bounds[text_ids])
        ends = np.minimum(
            aligned_starts + self.lengths[items] + max_edits, bounds[text_ids + 1]
        )
        order = np.lexsort((aligned_starts, items, text_ids))
        text_ids = text_ids[order]
        items = items[order]
        starts = starts[order]
        ends = ends[order]
        is_first = mark_run_starts(text_ids, items) | (starts > np.roll(ends, 1))
        is_last = np.roll(is_first, -1)
        return text_ids[is_first], items[is_first], starts[is_first], ends[is_last]


def closest_passage(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance of ``pattern`` to a span of ``text``, and its earliest end.

    The current column of the distance matrix is stored as bit vectors of its +1 and -1 deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        if distance < best[0]:
            best = distance, end
    return best
