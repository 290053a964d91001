"""Tests for the physical query plans, which determine how the jobs perform at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from shelfcast.jobs import JOBS
from shelfcast.plans.run import Run
from shelfcast.settings import DEFAULTS


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("residual_whiteness", 0),
        ("baseline_holdout", 0),
        ("split_by_time", 0),
        ("fit_arma_errors", 1),
    ],
)
def test_series_are_shuffled_only_before_gap_filling(
    large, awkward, name, python_steps
):
    plan = get_query_plan(JOBS[name](large, awkward))
    dense_plan, _, sparse_plan = plan.rpartition("Generate explode(sequence(_from")
    shuffle_pattern = r"Exchange hashpartitioning\([^)]*store_number"
    assert (
        len(re.findall(shuffle_pattern, dense_plan)),
        len(re.findall(shuffle_pattern, sparse_plan)),
    ) == (0, 2)
    assert plan.count("EvalPython") == python_steps
    assert not re.search("CartesianProduct|NestedLoop|Exchange SinglePartition", plan)


def test_packed_arrays_are_not_rebuilt_per_period(large, awkward):
    plan = get_query_plan(JOBS["backtest_auto_models"](large, awkward))
    assert "lambdafunction" in plan
    assert not re.search(r"rows#\d+\.\w+\[lambda", plan)


def test_invoice_lines_are_aggregated_before_roster_join(large, awkward):
    plan = get_query_plan(Run(large, awkward).cleaned_sums(DEFAULTS.days))
    above_scan = plan[: plan.index("invoice_lines")]
    join_pos, shuffle_pos, partial_sum_pos = map(
        above_scan.rindex, ["Join", "Exchange", "partial_sum"]
    )
    assert join_pos < shuffle_pos < partial_sum_pos


def test_forecasts_are_partially_deduplicated_before_shuffle(large, awkward):
    plan = get_query_plan(JOBS["forecast_rollup"](large, awkward))
    assert re.search(r"WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])
