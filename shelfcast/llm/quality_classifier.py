"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., 2013), whose L1 penalty keeps the model sparse. In each
epoch, every shard of the sample trains from the same initial state in its own task, and the
resulting states are averaged. Scoring is a sparse dot product and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    RollingHasher,
    TokenizedTexts,
    get_group_offsets,
    mark_run_starts,
    slice_by_bytes,
    text_udf,
)
from shelfcast.llm.columns import sanitize_utf8_text
from shelfcast.llm.frames import CheckpointScope, broadcast_if_small, sample_by_hash

SHARD_ROWS = 4096
# Per-shard state deltas are summed in dense blocks of this many elements.
BLOCK_SIZE = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Feature hashing, sampling and FTRL hyperparameters."""

    ngram: int = 2  # maximum n-gram length in words
    bits: int = (
        20  # n-grams are hashed to 2 ** bits weights, plus one for the intercept
    )
    sample_rows: int = 20_000  # maximum number of labelled documents to train on
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A sparse model stored as nonzero ``weights`` and their feature indices (``places``)."""

    training: TrainingConfig
    places: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        weights = np.zeros(2**self.training.bits + 1)
        weights[self.places] = self.weights
        text_indices, feature_indices, values = features(texts, self.training)
        return pa.array(
            _sigmoid(
                np.bincount(text_indices, weights[feature_indices] * values, len(texts))
            )
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_col: str = "quality",
) -> QualityModel:
    """Train the classifier on labelled documents, sampled by a hash of ``doc_id``.

    Null IDs and labels other than 0 or 1 are dropped, and conflicting labels are averaged. Only one
    text is used per ID. Without training examples, every score is 0.5. The model is independent of
    partitioning, row order and all other columns.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg(label_col).alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    with CheckpointScope() as checkpoints:
        doc_labels = checkpoints.table(
            doc_labels.withColumn("lot", F.xxhash64("doc_id"))
        )
        sample = checkpoints.table(sample_by_hash(doc_labels, config.sample_rows))
        n_shards = sample.count() // SHARD_ROWS + 1
        examples = docs.select("doc_id", sanitize_utf8_text()).join(
            broadcast_if_small(sample), "doc_id"
        )
        examples = examples.groupBy("lot", "label").agg(F.max("text").alias("text"))
        shards = examples.withColumn(
            "shard", F.pmod("lot", F.lit(n_shards)).cast("int")
        )
        shards = shards.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "lot"
        )
        checkpoints.callback(shards.persist().unpersist)

        learner = FtrlLearner(config)
        for _ in range(config.epochs):
            _run_epoch(learner, shards, n_shards)
    weights = learner.weights(slice(None))
    return QualityModel(config, np.flatnonzero(weights), weights[weights != 0])


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability of label 1. Null and empty texts are scored by the intercept alone."""
    return text_udf(model.probabilities, "double")(text)


def features(
    texts: pa.Array, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in COO format: text indices, feature indices and values.

    Each distinct n-gram has the value ``1 / sqrt(total n-gram count)``. A text without repeats thus
    has unit norm regardless of length, while a repetitive one scores close to the intercept.
    """
    words = TokenizedTexts.of(texts)
    intercept_idx = 2**config.bits
    hasher = RollingHasher(words)
    stride = 2 * intercept_idx
    flat_indices = [np.arange(len(texts)) * stride + intercept_idx]
    for width in range(1, config.ngram + 1):
        feature_indices = (hasher.of_width(width) >> (64 - config.bits)).astype(int)
        text_indices = words.owners[: len(feature_indices)]
        flat_indices.append(
            (text_indices * stride + feature_indices)[
                text_indices == words.owners[width - 1 :]
            ]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    ngram_counts = (
        np.diff(np.searchsorted(flat_indices, np.arange(len(texts) + 1) * stride)) - 1
    )
    unique_indices = flat_indices[mark_run_starts(flat_indices)]
    text_indices = unique_indices >> (config.bits + 1)
    feature_indices = unique_indices & (stride - 1)
    values = np.where(
        feature_indices == intercept_idx,
        1.0,
        (np.maximum(ngram_counts, 1) ** -0.5)[text_indices],
    )
    return text_indices, feature_indices, values


class FtrlLearner:
    """FTRL-Proximal optimizer that tracks per-weight sums of adjusted and squared gradients."""

    def __init__(self, config: TrainingConfig, state: np.ndarray | None = None) -> None:
        self.training = config
        self.state = (
            np.zeros((2, 2**config.bits + 1)) if state is None else state.copy()
        )

    def weights(self, feature_indices: np.ndarray | slice) -> np.ndarray:
        config = self.training
        adjusted_sum = self.state[0][feature_indices]
        grad_sq_sum = self.state[1][feature_indices]
        soft_thresholded = np.sign(adjusted_sum) * np.maximum(
            np.abs(adjusted_sum) - config.l1, 0.0
        )
        return -soft_thresholded / (
            (config.beta + np.sqrt(grad_sq_sum)) / config.alpha + config.l2
        )

    def learn(
        self, feature_indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        adjusted_sum, grad_sq_sum = self.state
        weights = self.weights(feature_indices)
        old_sq_sum = grad_sq_sum[feature_indices]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        grad_sq_sum[feature_indices] = new_sq_sum = old_sq_sum + gradient**2
        sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.training.alpha
        adjusted_sum[feature_indices] += gradient - sigma * weights


def _run_epoch(learner: FtrlLearner, shards: DataFrame, n_shards: int) -> None:
    config = learner.training
    broadcast_state = shards.sparkSession.sparkContext.broadcast(learner.state)

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                text_indices, feature_indices, values = features(chunk["text"], config)
                split_points = get_group_offsets(text_indices, len(chunk))[1:-1]
                vectors = np.split(feature_indices, split_points), np.split(
                    values, split_points
                )
                yield from zip(
                    chunk["shard"].to_pylist(), *vectors, chunk["label"].to_pylist()
                )

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_examples in groupby(
            iter_examples(batches), key=itemgetter(0)
        ):
            shard_learner = FtrlLearner(config, broadcast_state.value)
            for _, *example in shard_examples:
                shard_learner.learn(*example)
            delta = (
                (shard_learner.state - broadcast_state.value).astype(np.float32).ravel()
            )
            for offset in range(0, len(delta), BLOCK_SIZE):
                block = delta[offset : offset + BLOCK_SIZE].tobytes()
                yield pa.record_batch(
                    {"first": [offset], "move": [block], "shard": [shard_id]}
                )

    def sum_deltas(blocks: pa.Table) -> pa.Table:
        sorted_blocks = blocks.sort_by("shard")["move"].to_pylist()
        total = sum(np.frombuffer(block, np.float32) for block in sorted_blocks)
        return pa.table({"first": blocks["first"][:1], "move": [total.tobytes()]})

    blocks = shards.mapInArrow(
        compute_deltas, "first long, move binary, shard long"
    ).groupBy("first")
    for offset, delta in blocks.applyInArrow(
        sum_deltas, "first long, move binary"
    ).collect():
        learner.state.ravel()[offset : offset + BLOCK_SIZE] += (
            np.frombuffer(delta, np.float32) / n_shards
        )
    broadcast_state.destroy()


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
