"""A skip-chain conditional random field (CRF) for PII tagging (Sutton and McCallum, 2004).

Nodes are tokens whose word shape could indicate PII, which excludes plain lowercase words.
Chain edges connect adjacent tokens. Skip edges connect each node to the first in its text with the
same normalised form, keeping the edge count linear. Loopy belief propagation gives the marginals.

Plain tokens that match a tagged node are then attached to it as leaves, each by one skip edge. They
receive its label but send no messages back; otherwise a few could outweigh the cue that tagged it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    TokenizedTexts,
    get_group_offsets,
    mark_run_starts,
    normalize_words,
)
from shelfcast.llm.patterns import (
    ACCESS_KEY_PATTERN,
    SECRET_ASSIGNMENT_PATTERN,
    CUE_WORDS,
    PII_PATTERNS,
    Span,
)

LABELS = ("other", *PII_PATTERNS, "name", "secret")
EDGE_TYPES = ("neighbour", "joined", "skip")
PUNCTUATION = "\"'()[]{}<>,.;:!?*#$%&|“”‘’«»"

# Word shapes, matched after trimming surrounding punctuation. The first match takes precedence.
SHAPES = {
    "assignment": rf"{SECRET_ASSIGNMENT_PATTERN}\S{{6,}}",
    "access_key": rf"^(?:{ACCESS_KEY_PATTERN})$",
    "address": r"@",
    "number": r"^\+?[0-9][0-9.()/-]*$",
    "opaque": r"^[\w+/=-]{8,}[0-9][\w+/=-]{8,}$",
    "mixed": r"[0-9]",
    "title": r"^\p{Lu}\p{Ll}[\pL'’-]*$",
    "capitals": r"\p{Lu}",
    "plain": r"",
}
NON_PLAIN_PATTERN = r"[\p{Lu}0-9@=:]"
PLAIN_SHAPE_INDEX = len(SHAPES) - 1
CUE_NAMES = ("none", *CUE_WORDS)

# Each node has one feature per template: its shape crossed with one of these values.
FEATURE_TEMPLATES = {
    "opens_sentence": (False, True),
    "cue_before": CUE_NAMES,
    "own_cue": CUE_NAMES,
    "shape_before": tuple(SHAPES),
    "shape_after": tuple(SHAPES),
    "pattern": LABELS,
}
FEATURES = [
    (template, value)
    for template, values in FEATURE_TEMPLATES.items()
    for value in values
]
N_WEIGHTS = (len(FEATURES) * len(SHAPES) + len(EDGE_TYPES) * len(LABELS)) * len(LABELS)

# Short numbers repeat by chance, so they get no skip edges.
MIN_SKIP_DIGITS = 6
DAMPING, TOLERANCE, MOST_SWEEPS = 0.2, 0.01, 100


def potentials(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unary (feature, shape, label) and pairwise (edge type, label, label) weight views."""
    n_labels = len(LABELS)
    unary, pairwise = np.split(weights, [len(FEATURES) * len(SHAPES) * n_labels])
    return unary.reshape(-1, len(SHAPES), n_labels), pairwise.reshape(
        -1, n_labels, n_labels
    )


def prior_weights() -> np.ndarray:
    """Return initial weights: cues and patterns indicate PII, and matching tokens share labels."""
    weights = np.zeros(N_WEIGHTS)
    unary, pairwise = potentials(weights)

    def set_prior(
        label: str, weight: float, feature: tuple, shapes: Iterable[str] = SHAPES
    ) -> None:
        shape_indices = [list(SHAPES).index(shape) for shape in shapes]
        unary[FEATURES.index(feature), shape_indices, LABELS.index(label)] = weight

    for is_sentence_start in (False, True):
        bias_feature = ("opens_sentence", is_sentence_start)
        for label in LABELS[1:]:
            set_prior(label, -6.0, bias_feature)
        set_prior("name", -2.0 if is_sentence_start else -1.0, bias_feature, ["title"])
        set_prior("name", -2.0, bias_feature, ["capitals"])
        set_prior("secret", 10.0, bias_feature, ["assignment", "access_key"])
        set_prior("secret", -2.0, bias_feature, ["opaque", "mixed"])
    for pii_type in PII_PATTERNS:
        set_prior(pii_type, 24.0, ("pattern", pii_type))
    set_prior("name", 20.0, ("cue_before", "name"), ["title"])
    set_prior("name", -40.0, ("own_cue", "name"))
    set_prior("secret", 20.0, ("cue_before", "secret"), ["opaque", "mixed"])

    _, joined_weights, skip_weights = pairwise
    name_index = LABELS.index("name")
    joined_weights[name_index, 0], joined_weights[0, name_index] = -10.0, -1.5
    skip_weights[:] = -16.0
    np.fill_diagonal(skip_weights, [0.0] + [0.9] * (len(LABELS) - 1))
    return weights


class Beliefs(NamedTuple):
    nodes: np.ndarray  # unnormalised log beliefs by node and label
    messages: (
        np.ndarray
    )  # forward messages for all edges, followed by backward messages
    restless: np.ndarray  # nodes whose messages had not converged by the last iteration


class SkipChainGraph:
    """CRF nodes, features and edges for a batch of texts, given their pattern match spans."""

    def __init__(
        self, texts: pa.Array, pattern_spans: Sequence[Sequence[Span]]
    ) -> None:
        tokens = TokenizedTexts.of(texts)
        trimmed_vocab = pc.utf8_trim(tokens.spellings, PUNCTUATION)
        shapes = _encode_shapes(trimmed_vocab)
        cues = _encode_cues(trimmed_vocab)
        positions = np.flatnonzero(shapes[tokens.codes] != PLAIN_SHAPE_INDEX)
        token_ids = tokens.codes[positions]
        self._words = tokens
        self._cores = trimmed_vocab
        self._places = positions
        self.owners = tokens.owners[positions]
        self.shapes = shapes[token_ids]
        self.starts = tokens.starts[positions]
        self.ends = tokens.ends[positions]
        self.bounds = get_group_offsets(self.owners, len(texts))

        def lookup_neighbour(
            table: np.ndarray, offset: int, default: int
        ) -> np.ndarray:
            neighbours = np.clip(positions + offset, 0, len(tokens.codes) - 1)
            has_neighbour = (neighbours == positions + offset) & (
                tokens.owners[neighbours] == self.owners
            )
            return np.where(has_neighbour, table[tokens.codes[neighbours]], default)

        previous_cues = lookup_neighbour(cues, -1, 0)
        feature_values = {
            "opens_sentence": lookup_neighbour(
                _matches_pattern(tokens.spellings, r"[.!?][\"”»)]*$"), -1, 1
            ),
            "cue_before": np.where(
                previous_cues == CUE_NAMES.index("link"),
                lookup_neighbour(cues, -2, 0),
                previous_cues,
            ),
            "own_cue": cues[token_ids],
            "shape_before": lookup_neighbour(shapes, -1, PLAIN_SHAPE_INDEX),
            "shape_after": lookup_neighbour(shapes, 1, PLAIN_SHAPE_INDEX),
            "pattern": self.labels_of(pattern_spans),
        }
        feature_offsets = {
            name: FEATURES.index((name, options[0]))
            for name, options in FEATURE_TEMPLATES.items()
        }
        self.features = [
            feature_offsets[name] + value for name, value in feature_values.items()
        ]

        left_nodes = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(self.owners) == 0)
        )
        is_title = self.shapes == list(SHAPES).index("title")
        ends_with_letter = _matches_pattern(
            tokens.spellings.take(token_ids[left_nodes]), r"\pL$"
        )
        same_line = (
            tokens.lines[positions[left_nodes]]
            == tokens.lines[positions[left_nodes] + 1]
        )
        span_continues = np.zeros(len(positions), bool)
        for _, nodes in self._covered(pattern_spans):
            span_continues[nodes][:-1] = True
        is_joined = (
            is_title[left_nodes]
            & is_title[left_nodes + 1]
            & ends_with_letter
            & same_line
        ) | span_continues[left_nodes]
        skip_sources, skip_targets = self._skip_edges(positions)
        self.tails = np.append(left_nodes, skip_sources)
        self.heads = np.append(left_nodes + 1, skip_targets)
        self.kinds = np.append(
            is_joined, np.full(len(skip_sources), EDGE_TYPES.index("skip"))
        )

    def _skip_edges(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Link each normalised form's first entry in ``positions`` to its repeats in that text."""
        trimmed_vocab = self._cores
        token_ids = self._words.codes[positions]
        text_indices = self._words.owners[positions]
        unique_ids, inverse = np.unique(token_ids, return_inverse=True)
        stripped = pc.replace_substring_regex(
            trimmed_vocab.take(unique_ids),
            rf"^\S*{SECRET_ASSIGNMENT_PATTERN}|['’]s$",
            "",
        )
        forms = normalize_words(stripped).dictionary_encode()
        is_eligible = _matches_pattern(
            forms.dictionary, rf"^\pL\pL|.{{{MIN_SKIP_DIGITS}}}"
        )
        form_ids = forms.indices.to_numpy()[inverse]
        nodes = np.flatnonzero(is_eligible[form_ids])
        nodes = nodes[np.lexsort((form_ids[nodes], text_indices[nodes]))]
        is_first = mark_run_starts(text_indices[nodes], form_ids[nodes])
        return nodes[is_first][np.cumsum(is_first) - 1][~is_first], nodes[~is_first]

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each node's label index from an overlapping span, or 0 ("other") if none."""
        labels = np.zeros(len(self.owners), int)
        for label, nodes in self._covered(spans):
            labels[nodes] = LABELS.index(label)
        return labels

    def _covered(self, spans: Sequence[Sequence[Span]]) -> Iterator[tuple[str, slice]]:
        """Yield each span's label and the slice of nodes it overlaps."""
        for low, high, text_spans in zip(self.bounds, self.bounds[1:], spans):
            for label, start, end in text_spans:
                first_node = low + np.searchsorted(
                    self.ends[low:high], start, side="right"
                )
                yield label, slice(
                    first_node, low + np.searchsorted(self.starts[low:high], end)
                )

    def propagate(
        self, weights: np.ndarray, label_penalties: np.ndarray | float = 0.0
    ) -> Beliefs:
        """Run damped sum-product belief propagation.

        Each iteration recomputes only messages that changed or whose sender's belief was updated.
        """
        unary, pairwise = potentials(weights)
        log_beliefs = (
            sum(unary[feature, self.shapes] for feature in self.features)
            + label_penalties
        )
        senders = np.append(self.tails, self.heads)
        receivers = np.append(self.heads, self.tails)
        reverse_edges = np.roll(np.arange(len(senders)), len(self.tails))
        edge_types = np.append(self.kinds, self.kinds + len(EDGE_TYPES))
        factors = np.exp(np.concatenate([pairwise, pairwise.transpose(0, 2, 1)]))

        messages = np.zeros((len(senders), len(LABELS)))
        active_edges = np.arange(len(senders))
        for _ in range(MOST_SWEEPS):
            if not len(active_edges):
                break
            outgoing = _softmax(
                log_beliefs[senders[active_edges]]
                - messages[reverse_edges[active_edges]]
            )
            for edge_type, factor in enumerate(factors):
                rows = np.flatnonzero(edge_types[active_edges] == edge_type)
                outgoing[rows] = outgoing[rows] @ factor
            deltas = (1 - DAMPING) * (
                np.log(outgoing / outgoing[:, :1]) - messages[active_edges]
            )
            exceeds_tolerance = np.abs(deltas).max(axis=1) > TOLERANCE
            updated_edges = active_edges[exceeds_tolerance]
            deltas = deltas[exceeds_tolerance]
            messages[updated_edges] += deltas
            np.add.at(log_beliefs, receivers[updated_edges], deltas)
            needs_update = (
                np.bincount(receivers[updated_edges], minlength=len(log_beliefs)) > 0
            )[senders]
            needs_update[updated_edges] = True
            active_edges = np.flatnonzero(needs_update)
        return Beliefs(log_beliefs, messages, senders[active_edges])

    def plain_repeats(self, weights: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        """Return (text index, label, start, end) for plain tokens that inherit a node's label."""
        tokens = self._words
        tagged_nodes = np.flatnonzero(labels)
        is_candidate = np.isin(tokens.owners, self.owners[tagged_nodes])
        is_candidate[self._places] = False
        positions = np.append(self._places[tagged_nodes], np.flatnonzero(is_candidate))
        skip_sources, skip_targets = self._skip_edges(positions)
        is_leaf_edge = (skip_sources < len(tagged_nodes)) & (
            skip_targets >= len(tagged_nodes)
        )
        best_target_labels = potentials(weights)[1][EDGE_TYPES.index("skip")].argmax(
            axis=1
        )
        leaf_labels = best_target_labels[
            labels[tagged_nodes[skip_sources[is_leaf_edge]]]
        ]
        leaves = positions[skip_targets[is_leaf_edge]][leaf_labels > 0]
        return zip(
            tokens.owners[leaves],
            leaf_labels[leaf_labels > 0],
            tokens.starts[leaves],
            tokens.ends[leaves],
        )

    def gradient(
        self, weights: np.ndarray, labels: np.ndarray, label_penalties: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected feature counts."""
        beliefs = self.propagate(weights, label_penalties)
        grad = np.zeros(N_WEIGHTS)
        unary_grad, pairwise_grad = potentials(grad)
        residuals = np.eye(len(LABELS))[labels] - _softmax(beliefs.nodes)
        for feature in self.features:
            np.add.at(unary_grad, (feature, self.shapes), residuals)

        forward, backward = np.split(beliefs.messages, 2)
        tail_scores = beliefs.nodes[self.tails] - backward
        head_scores = beliefs.nodes[self.heads] - forward
        joint_scores = (
            tail_scores[:, :, None]
            + potentials(weights)[1][self.kinds]
            + head_scores[:, None, :]
        )
        expected = _softmax(joint_scores.reshape(-1, len(LABELS) ** 2)).reshape(
            joint_scores.shape
        )
        np.subtract.at(pairwise_grad, self.kinds, expected)
        np.add.at(
            pairwise_grad, (self.kinds, labels[self.tails], labels[self.heads]), 1.0
        )
        # "other" is the reference label, so its weights are fixed at zero.
        unary_grad[:, :, 0] = pairwise_grad[:, 0, 0] = 0.0
        return grad


def _matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _encode_shapes(trimmed_vocab: pa.Array) -> np.ndarray:
    shapes = np.full(len(trimmed_vocab), PLAIN_SHAPE_INDEX)
    unmatched = np.flatnonzero(_matches_pattern(trimmed_vocab, NON_PLAIN_PATTERN))
    for shape_index, pattern in enumerate(SHAPES.values()):
        is_match = _matches_pattern(trimmed_vocab.take(unmatched), pattern)
        shapes[unmatched[is_match]] = shape_index
        unmatched = unmatched[~is_match]
    return shapes


def _encode_cues(trimmed_vocab: pa.Array) -> np.ndarray:
    cue_by_word = {
        word: CUE_NAMES.index(cue)
        for cue, words in CUE_WORDS.items()
        for word in words.split()
    }
    indices = pc.index_in(
        pc.utf8_lower(trimmed_vocab), value_set=pa.array(list(cue_by_word))
    )
    return np.array([*cue_by_word.values(), 0])[indices.fill_null(-1).to_numpy()]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
