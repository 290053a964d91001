"""Word probabilities under a unigram subword model, marginalised over all segmentations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from copy import copy
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.batches import (
    mark_run_starts,
    expand_counts,
    encode_with_markers,
    slice_by_bytes,
)

# Assumed text length in pieces. Sets the end-of-sequence (EOS) probability, which vocabularies omit.
PIECES_PER_TEXT = 1000
BLOCK_BYTES = 128 << 10


class Arcs(NamedTuple):
    """Segmentation lattices for a batch of words. Nodes are byte positions; each arc is one piece."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray  # per node: word index, and byte offset within that word (depths)
    depths: np.ndarray
    entries: np.ndarray  # per word: start node, and end node (exits)
    exits: np.ndarray

    def reversed(self) -> Arcs:
        swapped = {
            "sources": self.targets,
            "targets": self.sources,
            "entries": self.exits,
        }
        return self._replace(
            **swapped, exits=self.entries, depths=self.depths.max() - self.depths
        )


class Lattice:
    """A vocabulary stored as a byte trie, with a log probability for each piece and for EOS.

    Each word is encoded with a leading space. Pieces never cross word boundaries, so the
    probability of a text is the product of its word probabilities and the EOS probability.
    """

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        """Build the trie, adding byte fallback at the minimum weight so any word can be segmented."""
        piece_weights = Counter(
            {p: w for p, w in weights.items() if p == b" " or _is_within_word(p)}
        )
        byte_pieces = (bytes([byte]) for byte in range(256) if not 0x09 <= byte <= 0x0D)
        piece_weights.update(
            dict.fromkeys(byte_pieces, min(piece_weights.values(), default=1.0))
        )
        self.pieces = list(piece_weights)
        unnormalised = np.array(
            [*piece_weights.values(), piece_weights.total() / PIECES_PER_TEXT]
        )
        self.log_probs = np.log(unnormalised / unnormalised.sum())

        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @property
    def log_end(self) -> float:
        return float(self.log_probs[-1])

    def refitted(self, counts: np.ndarray) -> Lattice:
        """Return a copy re-estimated from piece and EOS ``counts``, with this model as the prior."""
        smoothed_counts = counts + len(counts) * np.exp(self.log_probs)
        fitted = copy(self)
        fitted.log_probs = np.log(smoothed_counts / smoothed_counts.sum())
        return fitted

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Compute each word's natural log probability with the forward algorithm."""
        lattices = (
            self._arcs(words[chunk])
            for chunk in slice_by_bytes(words, most_bytes=BLOCK_BYTES)
        )
        return np.concatenate([self._forward(arcs)[arcs.exits] for arcs in lattices])

    def expected_counts(self, words: pa.Array, occurrences: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count in ``words`` with the forward-backward algorithm."""
        counts = np.zeros(len(self.pieces))
        for chunk in slice_by_bytes(words, most_bytes=BLOCK_BYTES):
            arcs = self._arcs(words[chunk])
            log_alpha = self._forward(arcs)
            log_beta = self._forward(arcs.reversed())
            log_joint = (
                log_alpha[arcs.sources]
                + self.log_probs[arcs.pieces]
                + log_beta[arcs.targets]
            )
            word_ids = arcs.words[arcs.sources]
            arc_counts = (
                np.exp(log_joint - log_alpha[arcs.exits][word_ids])
                * occurrences[chunk][word_ids]
            )
            counts += np.bincount(arcs.pieces, arc_counts, len(counts))
        return counts

    def _arcs(self, words: pa.Array) -> Arcs:
        """Traverse the trie from all byte offsets at once, stopping at the newline after each word."""
        data, bounds = encode_with_markers(words, " ", "\n")
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), int)
        matches = []
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes * 256 + data[starts + len(matches)]) + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + len(matches) + 1,
                    pieces[terminal],
                )
            )
        columns = (np.concatenate(parts) for parts in zip(*matches))
        return Arcs(
            *columns, *expand_counts(np.diff(bounds)), bounds[:-1], bounds[1:] - 1
        )

    def _forward(self, arcs: Arcs) -> np.ndarray:
        """Compute the log total weight of all paths from a word's start node to each of its nodes.

        Arcs with the same source depth have distinct targets, so each depth is one vectorised update.
        """
        log_alpha = np.full(len(arcs.depths), -np.inf)
        log_alpha[arcs.entries] = 0.0
        depths = arcs.depths.astype(np.min_scalar_type(arcs.depths.max()))[arcs.sources]
        order = np.argsort(depths, kind="stable")
        sources = arcs.sources[order]
        targets = arcs.targets[order]
        weights = self.log_probs[arcs.pieces[order]]
        level_starts = np.flatnonzero(mark_run_starts(depths[order]))
        for level in map(slice, level_starts, np.append(level_starts[1:], len(order))):
            nodes = targets[level]
            log_alpha[nodes] = np.logaddexp(
                log_alpha[nodes], log_alpha[sources[level]] + weights[level]
            )
        return log_alpha


def _is_within_word(piece: bytes) -> bool:
    return piece.split() == [piece.removeprefix(b" ")]
