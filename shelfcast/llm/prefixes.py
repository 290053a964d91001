"""Build shingle sets and prefix-filter signatures for a batch of texts.

Shingles are sorted by ascending frequency, grouped into classes and hashed into buckets. In a
bucket of class ``k``, two sets that share fewer than ``k`` tokens differ in all but at most
``k - 1`` of its tokens. A prefix is extended until this lower bound on mismatches exceeds what the
threshold allows, so two similar sets always share a ``k``-token combination in their prefixes
(Wang, Xiao, Qin et al., 2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    RollingHasher,
    TokenizedTexts,
    get_group_offsets,
    mark_run_starts,
    expand_counts,
    to_list_array,
    mix_hash64,
    to_struct_array,
)

# A token packs a shingle's frequency grade above its hash bits, so that rare tokens sort first.
HASH_BITS = 58
GRADE_SLOTS = 1 << 24
# Minimum frequency grades at which tokens are indexed in pairs and in triples.
CLASS_GRADES = (1, 8)
# Tokens that do not count toward the mismatch bound, over one bucket per class: 0 + 1 + 2.
IDLE_TOKENS = 3
MAX_SKETCH_WORDS = 32

PROFILE_SCHEMA = (
    "size long, sketch array<long>, postings array<struct<signature long, missed int>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the minimum Jaccard similarity (``percent``) for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                f"the width must be positive and the percent 50 to 100, not {self}"
            )


def build_shingle_sets(
    texts: pa.Array, width: int, frequency_grades: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and tokens, deduplicated and sorted per text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    offsets = words.bounds
    n_words = np.diff(offsets)
    text_indices, positions = expand_counts(
        np.maximum(n_words - width + 1, np.sign(n_words))
    )
    starts = offsets[text_indices] + positions
    hashes = RollingHasher(words).between(
        starts, np.minimum(starts + width, offsets[1:][text_indices])
    )
    tokens = hashes >> (64 - HASH_BITS)
    if frequency_grades is not None:
        tokens |= frequency_grades[grade_slots(tokens)].astype(np.uint64) << HASH_BITS
    for text_tokens in np.split(
        tokens, get_group_offsets(text_indices, len(texts))[1:-1]
    ):
        text_tokens.sort()
    is_first = mark_run_starts(text_indices, tokens)
    return text_indices[is_first], tokens[is_first]


def grade_slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(GRADE_SLOTS - 1)).astype(np.int32)


def overlaps(left: pa.Array, right: pa.Array, width: int) -> pa.Array:
    """Return the shingle intersection (``shared``) and union (``all``) sizes for each text pair."""
    encoded = pa.concat_arrays([left, right]).dictionary_encode()
    text_indices, tokens = build_shingle_sets(encoded.dictionary, width)
    shingle_sets = np.split(
        tokens, get_group_offsets(text_indices, len(encoded.dictionary))[1:-1]
    )
    pairs = [
        (shingle_sets[a], shingle_sets[b])
        for a, b in encoded.indices.to_numpy().reshape(2, -1).T
    ]
    n_shared = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return to_struct_array(
        shared=n_shared, all=np.array([len(a) + len(b) for a, b in pairs]) - n_shared
    )


def build_profiles(
    texts: pa.Array, config: SimilarityConfig, frequency_grades: np.ndarray
) -> pa.Array:
    """Return each text's shingle set size, sketch and postings, following ``PROFILE_SCHEMA``.

    ``missed`` is the minimum number of the set's tokens that a candidate match lacks if it shares
    no earlier signature.
    """
    text_indices, tokens = build_shingle_sets(texts, config.width, frequency_grades)
    offsets = get_group_offsets(text_indices, len(texts))
    posting_text_indices, signatures, missed = _build_postings(
        tokens, offsets, config.percent
    )
    text_order = np.argsort(posting_text_indices, kind="stable")
    postings = to_struct_array(
        signature=signatures.view(np.int64), missed=missed.astype(np.int32)
    )
    return to_struct_array(
        size=np.diff(offsets),
        sketch=_build_sketches(text_indices, tokens, np.diff(offsets), config.percent),
        postings=to_list_array(
            postings.take(text_order), posting_text_indices[text_order], len(texts)
        ),
    )


def _build_postings(
    tokens: np.ndarray, offsets: np.ndarray, percent: int
) -> list[np.ndarray]:
    """Return the text index, signature and ``missed`` count of every prefix token combination.

    The bucket count grows with a set's power-of-two size band, which keeps the number of
    combinations linear in the set size. Each set is indexed in its own size band and in that of
    its smallest possible match.
    """
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * percent // 100)
    text_indices, band_offsets = expand_counts(
        np.sign(sizes) + _floor_log2(sizes) - _floor_log2(min_overlap)
    )
    band_min_size = 1 << (_floor_log2(sizes)[text_indices] - band_offsets)
    max_missed = (sizes - min_overlap)[text_indices]
    n_buckets = np.maximum(band_min_size * min(100 - percent, percent // 2) // 200, 1)
    can_combine = band_min_size * percent > 100 * IDLE_TOKENS

    prefix_ids, positions = expand_counts(
        np.minimum(sizes[text_indices], max_missed + 1 + IDLE_TOKENS * n_buckets)
    )
    tokens = tokens[offsets[text_indices][prefix_ids] + positions]
    frequency_grades = (tokens >> HASH_BITS).astype(int)
    classes = (
        np.searchsorted(CLASS_GRADES, frequency_grades, side="right")
        * can_combine[prefix_ids]
    )
    buckets = grade_slots(tokens) % n_buckets[prefix_ids]
    sort_order = np.lexsort((buckets, classes, prefix_ids))
    bucket_starts = np.flatnonzero(
        mark_run_starts(
            prefix_ids[sort_order], classes[sort_order], buckets[sort_order]
        )
    )
    _, rank_in_bucket = expand_counts(np.diff(bucket_starts, append=len(tokens)))

    counts_as_miss = np.empty(len(tokens), int)
    counts_as_miss[sort_order] = rank_in_bucket >= classes[sort_order]
    cumulative_misses = np.cumsum(counts_as_miss) - counts_as_miss
    missed = (
        cumulative_misses - cumulative_misses[np.arange(len(tokens)) - positions]
    )[sort_order]
    prefix_ids = prefix_ids[sort_order]
    classes = classes[sort_order]
    token_hashes = mix_hash64(
        tokens[sort_order] + band_min_size[prefix_ids].astype(np.uint64)
    )

    # For each prefix token, enumerate its combinations with earlier tokens in the same bucket.
    last_idx = np.flatnonzero(missed <= max_missed[prefix_ids])
    current_idx = last_idx
    signatures = token_hashes[last_idx]
    postings = []
    for n_added in range(len(CLASS_GRADES) + 1):
        complete = classes[last_idx] == n_added
        postings.append(
            (
                text_indices[prefix_ids[last_idx[complete]]],
                signatures[complete],
                missed[last_idx[complete]],
            )
        )
        parent_idx, lookback = expand_counts(rank_in_bucket[current_idx] * ~complete)
        last_idx = last_idx[parent_idx]
        current_idx = current_idx[parent_idx] - 1 - lookback
        signatures = signatures[parent_idx] + token_hashes[current_idx]
    return [np.concatenate(parts) for parts in zip(*postings)]


def _build_sketches(
    text_indices: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, percent: int
) -> pa.Array:
    """Build parity bitmaps whose Hamming distance is at most the sets' symmetric difference size.

    The bitmap length is a power of two and at most doubles from one size band to the next.
    """
    target_words = (1 << _floor_log2(sizes)) * (100 - percent) // 400
    n_words = np.clip(1 << _floor_log2(target_words), 2, MAX_SKETCH_WORDS)
    bit_offsets = 64 * (np.cumsum(n_words) - n_words)
    bit_indices = bit_offsets[text_indices] + (
        grade_slots(tokens) & (64 * n_words - 1)[text_indices]
    )
    parity = np.bincount(bit_indices, minlength=64 * n_words.sum()) % 2 == 1
    return to_list_array(
        np.packbits(parity).view(np.int64), expand_counts(n_words)[0], len(sizes)
    )


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(int) - 1
