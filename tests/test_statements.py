"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from shelfcast.statements import load_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = load_statements()

ORDERED_JOBS = {
    "top_categories",
    "top_stores",
    "top_stores_in_scope",
    "yearly_coverage",
    "staging_audit",
    "sparsity_audit",
}


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in STATEMENTS]
)
def test_job_matches_reference_sql(name, source, result):
    expected = run_sql(source, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(result, expected, ordered=name in ORDERED_JOBS)
