import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries, url_filter
from shelfcast.llm.statements import URL_VERDICTS_SQL
from shelfcast.llm.url_filter import MAX_INDEX_BYTES, DigestArray, apply_url_rules
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_sorted, run_sql

RULE_SCHEMA = "verdict string, host string, path string"
RULES = [
    ("block", "test", "/"),
    ("allow", "Good.Test", None),
    ("block", "good.test", "/é/"),
    ("allow", "a.good.test", "/"),
    ("allow", "twice.test", "/"),
    ("block", "twice.test", "/"),
    ("block", "example", "/a-very-long-path/"),
    ("allow", "x.example", "/a"),
    ("block", "x.exam", "ple/"),
    ("block", None, "/"),
    ("block", "", ""),
    (None, "example", "/"),
]
CASES = [
    ("http://bad.test/a", "test/", "block"),
    ("http://bad.test", None, "allow"),
    ("HTTP://WWW.GOOD.TEST?to=/é/", "good.test", "allow"),
    ("http://notgood.test/", "test/", "block"),
    ("http://good.test/é/x#y", "good.test/é/", "block"),
    ("http://good.test/É/", "good.test", "allow"),
    ("http://a.good.test/é/", "a.good.test/", "allow"),
    ("http://twice.test/", "twice.test/", "block"),
    ("http://twice.test/", "twice.test/", "block"),
    ("http://x.example/a-very-long-path/", "example/a-very-long-path/", "block"),
    ("http://x.example/", None, "allow"),
    ("a://b/c://bad.test/", None, "allow"),
    ("http://" + "a." * 50_000 + "test/" + "b" * 100_000, "test/", "block"),
    ("bad.test/", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(CASES)]
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


@pytest.mark.parametrize("most_index_bytes", [MAX_INDEX_BYTES, 0])
def test_longest_matching_rule_takes_precedence(
    spark, pages, monkeypatch, most_index_bytes
):
    monkeypatch.setattr(url_filter, "FILE_BYTES", 150)
    verdicts_df = apply_url_rules(
        pages, spark.createDataFrame(RULES, RULE_SCHEMA), "allow", most_index_bytes
    )
    assert [row[1:] for row in collect_sorted(verdicts_df, "page_id rule verdict")] == [
        case[1:] for case in CASES
    ]
    assert set(verdicts_df.columns) == {*pages.columns, "host", "path"}


def test_resolves_hash_collisions_by_string_comparison():
    index = DigestArray(
        pa.record_batch({"key": [-5, 7, 7, 7], "rule": ["a", "b", "c", "d"]})
    )
    matches = index.find(
        np.array([7, 7, -5, 7, 9, 0]), pa.array(["d", "z", "b", "b", "a", "b"])
    )
    assert matches.select(["probe", "rule"]).to_pydict() == {
        "probe": [0, 3],
        "rule": ["d", "b"],
    }


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark, pages):
    unmatched_df = apply_url_rules(
        pages, spark.createDataFrame([], RULE_SCHEMA), default="block"
    )
    assert set(collect_sorted(unmatched_df, "rule verdict")) == {(None, "block")}
    assert apply_url_rules(
        pages.filter("page_id < 0"), spark.createDataFrame(RULES, RULE_SCHEMA)
    ).isEmpty()


def test_job_matches_reference_sql(spark, shared):
    assert_same_rows(
        queries.url_verdicts(spark, shared).toArrow(), run_sql(shared, URL_VERDICTS_SQL)
    )
