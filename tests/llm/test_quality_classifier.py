from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import quality_classifier, queries
from shelfcast.llm.quality_classifier import (
    FtrlLearner,
    TrainingConfig,
    features,
    fit_classifier,
    quality_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(bits=14, epochs=2)


def collect_scores(docs_df, model) -> list[float]:
    return [
        score
        for _, score in collect_sorted(docs_df.select("doc_id", quality_score(model)))
    ]


def test_unregularized_updates_match_adagrad():
    learner = FtrlLearner(TrainingConfig(bits=1, alpha=0.5, beta=1.0, l1=0.0, l2=0.0))
    weight = squared_gradient_sum = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.0, 0)]:
        learner.learn(np.array([1]), np.array([value]), label)
        gradient = (1 / (1 + exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.5 * gradient / (1 + sqrt(squared_gradient_sum))
    assert learner.weights(slice(None)) == pytest.approx([0, weight, 0])


def test_l1_regularization_keeps_weak_feature_weights_at_zero():
    learner = FtrlLearner(TrainingConfig(bits=1, l1=0.2))
    learner.learn(np.array([0, 1]), np.array([0.1, 1.0]), 1)
    assert list(np.sign(learner.weights(slice(None)))) == [0, 1, 0]


def test_features_are_distinct_ngrams_per_document():
    doc_indices, _, values = features(pa.array(["a b a b", "", "a"]), TrainingConfig())
    assert list(doc_indices) == [0] * 5 + [1] + [2] * 2
    assert values == pytest.approx([7**-0.5] * 4 + [1] * 4)


def test_learns_word_order_across_shards_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SHARD_ROWS", 64)
    texts = [
        f"{random_text(i, 2)} {['good not', 'not good'][i % 2]} {random_text(-i, 1)}"
        for i in range(300)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    model = fit_classifier(docs_df, labels_df, SMALL_TRAINING_CONFIG)
    assert [round(score) for score in collect_scores(docs_df, model)[200:]] == [
        0,
        1,
    ] * 50
    assert np.array_equal(
        fit_classifier(
            docs_df.repartition(7), labels_df, SMALL_TRAINING_CONFIG
        ).weights,
        model.weights,
    )
    subsampled_model = fit_classifier(
        docs_df, labels_df, TrainingConfig(bits=14, epochs=1, sample_rows=3)
    )
    assert 0 < len(subsampled_model.weights) <= 3 * 9 + 1


def test_scores_are_probabilities_for_edge_case_rows_and_labels(spark, odd, nothing):
    label_rows = [(1, 1), (1, 0), (None, 1), (2, None), (4, 0), (5, 7), (7, 1), (99, 1)]
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    scores = collect_scores(odd, fit_classifier(odd, labels_df, SMALL_TRAINING_CONFIG))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    untrained_model = fit_classifier(nothing, labels_df, SMALL_TRAINING_CONFIG)
    assert (
        set(collect_scores(odd, untrained_model)) == {0.5}
        and collect_scores(nothing, untrained_model) == []
    )


def test_job_meets_per_class_recall_targets_on_holdout(spark, shared):
    scored_df = queries.quality_scores(spark, shared).where("held_out")
    predictions = scored_df.join(
        queries.table(spark, shared, "labels"), "doc_id"
    ).toPandas()
    recall = (
        (predictions.predicted == predictions.quality)
        .groupby(predictions.quality)
        .mean()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.85
