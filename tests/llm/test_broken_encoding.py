"""Test that invalid UTF-8 bytes are read as U+FFFD. The malformed texts are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.jaccard_join import jaccard_groups
from shelfcast.llm.lattice import Lattice
from shelfcast.llm.lm_scoring import score_documents
from shelfcast.llm.personal_data import find_personal_data, fit_tagger
from shelfcast.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    quality_score,
)
from shelfcast.llm.quality_rules import compute_text_metrics
from shelfcast.llm.repeated_units import deduplicate_units
from tests.llm.corpus import random_text
from tests.support import collect_sorted

TEXTS = [
    b"Caf\xe9 \xff writes from cafe@example.com\n" + random_text(1, 60).encode(),
    b"Na\xefve\n" + random_text(1, 60).encode(),
    random_text(2, 60).encode() + b" cut \xe6\xbc",
]


def without_leaks(docs: DataFrame) -> DataFrame:
    return decontaminate(docs, docs.filter("doc_id = 2")).select("doc_id")


def likelihoods(docs: DataFrame) -> DataFrame:
    scored_df = score_documents(docs, Lattice({b"a": 1.0, b" ca": 2.0}), passes=1)
    return scored_df.select("doc_id", "n_known", F.round("score", 6))


def redactions(docs: DataFrame) -> DataFrame:
    tagged_df = find_personal_data(docs, fit_tagger(docs, rounds=1), redact=True)
    return tagged_df.select("doc_id", "redacted")


def remainders(docs: DataFrame) -> DataFrame:
    return deduplicate_units(docs).select("doc_id", "text")


def counts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.inline(F.array(compute_text_metrics("text"))))


def scores(docs: DataFrame) -> DataFrame:
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = fit_classifier(docs, labels_df, TrainingConfig(bits=10, epochs=1))
    return docs.select("doc_id", quality_score(model).alias("score"))


@pytest.mark.parametrize(
    "operator",
    [
        without_leaks,
        likelihoods,
        redactions,
        jaccard_groups,
        remainders,
        counts,
        scores,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_character(spark, operator):
    def make_docs(texts: list[bytes]) -> DataFrame:
        df = spark.createDataFrame(
            enumerate(texts), "doc_id long, text binary"
        ).coalesce(1)
        return df.withColumn("text", F.col("text").cast("string")).cache()

    sanitized_texts = [text.decode(errors="replace").encode() for text in TEXTS]
    assert (
        collect_sorted(operator(make_docs(TEXTS)))
        == collect_sorted(operator(make_docs(sanitized_texts)))
        != []
    )
