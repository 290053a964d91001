import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.quality_rules import (
    CalibrationConfig,
    binomial_cdf,
    calibrate,
    filter_documents,
    evaluate_documents,
    compute_text_metrics,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return random_text(seed, 100) + "#" * n_symbols


def test_text_metrics_match_reference_counts(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A ",
        "ab ",
        "é🙂",
        "#|",
        "\n",
        "\r\n",
        " \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [text for _, text, *_ in EDGE_CASE_ROWS] + [
        random_text(9, 200_000),
        "a " * 20_000,
    ]
    metrics_df = documents(spark, enumerate(texts)).select(
        "doc_id", F.inline(F.array(compute_text_metrics("text")))
    )
    actual = collect_sorted(
        metrics_df, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    )
    assert [row[1:] for row in actual] == [
        compute_reference_counts(text) for text in texts
    ]


@pytest.mark.parametrize("k, n", [(0, 1), (0, 90), (3, 200), (900, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, k, n):
    expected = Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    (actual,) = spark.range(1).select(binomial_cdf(F.lit(k), F.lit(n), 0.05)).first()
    assert actual == pytest.approx(float(expected), rel=1e-9)


def test_calibrates_thresholds_per_stratum_from_good_documents(spark):
    good = [("en", 0)] * 200 + [("code", n % 40) for n in range(200)] + [(None, 0)] * 70
    bad = [(lang, 30) for lang in ("en", "code", None) for _ in range(300)] + [
        ("code", 90)
    ]
    rows = [
        (i, make_text_with_symbols(i, n), lang)
        for i, (lang, n) in enumerate(good + bad)
    ]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(i, int(i < len(good))) for i in range(len(rows))], LABEL_SCHEMA
    )

    thresholds = {row.stratum: row for row in calibrate(docs_df, labels_df).collect()}
    assert set(thresholds) == {"en", "code"}
    assert thresholds["en"].symbols < 0.3 < 0.38 < thresholds["code"].symbols
    rejected_df = (
        evaluate_documents(docs_df, labels_df)
        .filter("NOT kept")
        .join(docs_df, "doc_id")
    )
    expected = {("code", "symbols"): 1, ("en", "symbols"): 300}
    assert Counter(collect_sorted(rejected_df, "lang failed_rule")) == expected

    # 70 good documents are enough to certify a stratum calibrated alone, but not alongside two others.
    assert calibrate(docs_df.filter("lang IS NULL"), labels_df).first().n_good == 70


def test_calibration_does_not_count_duplicates_as_independent_samples(spark):
    docs_df = documents(spark, enumerate([make_text_with_symbols(1, 0)] * 500))
    assert calibrate(
        docs_df, docs_df.select("doc_id", F.lit(1).alias("quality"))
    ).isEmpty()


def test_falls_back_to_base_rules_for_edge_case_rows_and_labels(spark, odd, nothing):
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (None, 1), (2, None), (99, 1)], LABEL_SCHEMA
    )
    evaluated_df = evaluate_documents(odd, labels_df)
    expected = sorted(
        (n, n >= 50, False) for n in (len(split(row[1])) for row in EDGE_CASE_ROWS)
    )
    assert collect_sorted(evaluated_df, "n_words kept certified") == expected
    filtered_df = filter_documents(odd, labels_df.limit(0))
    assert filtered_df.columns == odd.columns
    assert [doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")] == [
        None,
        1,
        1,
        1,
        2,
        7,
    ]
    assert evaluate_documents(nothing, labels_df).isEmpty()


def test_config_rejects_zero_false_rejection_rate():
    with pytest.raises(ValueError, match="guarantee"):
        CalibrationConfig(false_rejection=0)


def test_false_rejection_guarantee_holds_on_holdout(spark, shared):
    docs_df, labels_df = (
        queries.table(spark, shared, name) for name in ("documents", "labels")
    )
    certified_df = evaluate_documents(
        docs_df, labels_df.filter("doc_id % 3 > 0")
    ).filter("certified")
    holdout_df = certified_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.2
