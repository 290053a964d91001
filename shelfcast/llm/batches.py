"""Utilities for processing Arrow text batches with NumPy on executors, in size-limited slices."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def slice_by_bytes(*texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of at most ``most_bytes`` of text, not counting their last row."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(int) for column in texts
    )
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(sizes) - sizes) // most_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of text columns.

    Nulls are replaced with empty strings. Invalid UTF-8 bytes, which Spark strings allow but
    Arrow strings do not, are replaced with U+FFFD.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        texts = [column.fill_null("") for column in columns]
        return pa.concat_arrays(
            [func(*(t[rows] for t in texts)) for rows in slice_by_bytes(*texts)]
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    udf = F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda *columns: udf(*map(F.make_valid_utf8, columns))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``group_ids``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        get_group_offsets(group_ids, n_lists).astype(np.int32), values
    )


def get_group_offsets(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Return each group's start offset in ascending ``group_ids``, plus the final end offset."""
    return np.searchsorted(group_ids, np.arange(n_groups + 1))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and a zero-based counter per index."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(MIX_SECOND)
    return values ^ (values >> 31)


def encode_with_markers(
    texts: pa.Array, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Add a prefix and suffix to each text; return the concatenated UTF-8 bytes and offsets."""
    wrapped = pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int32, len(wrapped) + 1).astype(
        int
    )
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words, flattened and dictionary-encoded so each distinct word is processed once."""

    n_texts: int
    spellings: pa.Array
    codes: np.ndarray  # each word's index into spellings
    owners: np.ndarray  # index of the text containing the word
    starts: np.ndarray  # code point offset within that text
    ends: np.ndarray
    lines: np.ndarray  # line counter, incremented at each line feed

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = encode_with_markers(texts, "", " ")
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.append(
            np.flatnonzero(np.diff(is_whitespace, prepend=True)), len(data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(boundaries) - 1, 2)
        ).dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.string())
        codes = encoded.indices.to_numpy()

        byte_starts = boundaries[:-1:2]
        byte_ends = boundaries[1::2]
        word_offsets = np.searchsorted(byte_starts, text_offsets)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
        extra_bytes = np.append(0, np.cumsum(byte_ends - byte_starts - lengths))
        ends = (
            byte_ends
            - extra_bytes[1:]
            - (text_offsets - extra_bytes[word_offsets])[text_ids]
        )
        line_starts = np.searchsorted(byte_starts, np.flatnonzero(data == 0x0A))
        lines = np.cumsum(np.bincount(line_starts, minlength=len(codes) + 1)[:-1])
        return cls(len(texts), vocabulary, codes, text_ids, ends - lengths, ends, lines)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return get_group_offsets(self.owners, self.n_texts)

    def normalised(self) -> TokenizedTexts:
        """Lowercase words, strip non-alphanumeric characters and drop words that become empty."""
        vocabulary = normalize_words(self.spellings)
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        word_fields = ("codes", "owners", "starts", "ends", "lines")
        return replace(
            self,
            spellings=vocabulary,
            **{name: getattr(self, name)[non_empty] for name in word_fields},
        )


def normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


class RollingHasher:
    """A 64-bit polynomial rolling hash that hashes any word n-gram in constant time."""

    def __init__(self, words: TokenizedTexts) -> None:
        vocabulary = words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        terms = np.append(np.uint64(0), hashes[words.codes])
        self._sums = np.cumsum(terms * self._powers(GOLDEN, len(terms)))
        self._unshift = self._powers(pow(GOLDEN, -1, 2**64), len(terms))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hash64(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )

    def of_width(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        return self.between(slice(0, -width), slice(width, None))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))
