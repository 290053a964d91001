"""Tests for the pipeline's persisted tables: refresh, resume and end-to-end runs."""

import re
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import AnalysisException

from shelfcast.operators.features import build_daily_panel, roll_up_daily_panel
from shelfcast.plans import features, production
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.folders import materialized
from shelfcast.statements import load_statements
from tests import awkward as made_up
from tests.support import (
    KEYS,
    assert_same_rows,
    collect_sorted,
    list_data_files,
    day,
    frame,
    run_sql,
    sales,
    read_store_ranges,
    to_pandas,
)
from tests.test_plans import get_query_plan

JOB_BY_TABLE = {
    "staged_sales": "stage_sales",
    "daily_features": "daily_features",
    "weekly_features": "weekly_features",
}


def read_stored_table(spark, path):
    return spark.read.parquet(str(path)).drop("period").toArrow()


def assert_stages_match_sql(spark, source, target) -> None:
    for table, job in JOB_BY_TABLE.items():
        assert_same_rows(
            read_stored_table(spark, target / table),
            run_sql(source, load_statements()[job]),
        )
        ranges = read_store_ranges(target / table / "period=2022")
        assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


@pytest.mark.job("refresh_features")
def test_refresh_reports_table_totals_and_completion_time(source, result):
    (report,) = result.to_pylist()
    completed_at = report.pop("status").removeprefix("build_model_input completed at ")
    assert datetime.fromisoformat(completed_at) <= datetime.now(UTC)
    staged = run_sql(source, load_statements()["stage_sales"])
    daily = run_sql(source, load_statements()["daily_features"])
    assert report == {
        "staged_rows": staged.num_rows,
        "staged_sales": sum(staged["sale_dollars"].drop_null().to_pylist()),
        "daily_rows": daily.num_rows,
        "daily_sales": sum(daily["daily_sales"].to_pylist()),
    }


def test_resume_skips_completed_stages_and_rebuilds_stale_ones(
    spark, awkward, tmp_path
):
    target = tmp_path / "target"
    old_source = made_up.write_source(
        tmp_path / "earlier", invoice_lines=made_up.invoice_lines()[:99]
    )
    assert collect_sorted(
        features.resume_refresh(spark, old_source, target), "action"
    ) == 3 * [("built",)]

    # Staging does not read the holidays, so it completes before the daily stage fails.
    without_holidays = made_up.write_source(tmp_path / "broken", holiday_dates=None)
    with pytest.raises(AnalysisException, match="holiday_dates"):
        features.refresh_features(spark, without_holidays, target)
    staged_files = list_data_files(target / "staged_sales")

    actions = collect_sorted(
        features.resume_refresh(spark, awkward, target), "stage action"
    )
    assert actions == [("daily", "built"), ("staged", "kept"), ("weekly", "built")]
    assert list_data_files(target / "staged_sales") == staged_files
    assert_stages_match_sql(spark, awkward, target)
    assert collect_sorted(
        features.resume_refresh(spark, awkward, target), "action"
    ) == 3 * [("kept",)]


@pytest.fixture(scope="module")
def odd_days(spark):
    """Build a daily panel from duplicate, offsetting, null-amount and null-key invoice lines.

    Some lines fall in a week that spans a year boundary.
    """
    sales_df = sales(
        spark,
        *2 * [("2019-12-31", "new year", "tea", 1)],
        ("2020-01-01", "new year", "tea", 10),
        ("2021-03-09", "returned", "tea", 5),
        ("2021-03-10", "returned", "tea", -5),
        ("2021-03-09", "no dollars", "", None),
        ("2021-03-09", None, "tea", 7),
        ("2017-01-01", "both ends", "tea", 2),
        ("2024-12-31", "both ends", "tea", -3),
    )
    holidays_df = frame(
        spark, schemas.HOLIDAY_DATES, "holiday_date", ("2020-01-01",), ("2022-07-04",)
    )
    return materialized(build_daily_panel(sales_df, holidays_df, DEFAULTS))


def test_empty_weeks_and_flags_are_added_after_the_last_shuffle(odd_days):
    plan = get_query_plan(roll_up_daily_panel(odd_days, ranged=True))
    series_plan, _, _ = plan.partition("BroadcastExchange")
    dense_plan, _, sparse_plan = series_plan.partition("Generate explode")
    assert "Exchange" not in dense_plan
    assert "Not(EqualTo(daily_sales,0.00))" in sparse_plan
    assert not re.search("holiday|payday", sparse_plan)


@pytest.mark.parametrize(
    "kept", ["true", "false", "date BETWEEN '2019-06-05' AND '2021-01-02'"]
)
def test_range_partitioned_rollup_matches_dense_rollup(odd_days, kept):
    daily_df = odd_days.where(kept)
    assert_same_rows(
        *(roll_up_daily_panel(daily_df, ranged).toArrow() for ranged in (True, False))
    )


def test_end_to_end_persists_and_summarises_all_stages(spark, awkward, tmp_path):
    summary = to_pandas(production.forecast_end_to_end(spark, awkward, tmp_path), *KEYS)
    assert_stages_match_sql(spark, awkward, tmp_path)

    modelled = to_pandas(
        run_sql(awkward, load_statements()["future_regressors"]), *KEYS, "week_start"
    )
    assert summary[KEYS].equals(modelled[KEYS].drop_duplicates(ignore_index=True))
    coverage_columns = [
        "daily_rows",
        "weekly_rows",
        "forecast_rows",
        "first_forecast_date",
    ]
    assert (summary[coverage_columns] == [2922, 419, 12, day("2025-01-06")]).all(
        axis=None
    )

    weekly = to_pandas(
        read_stored_table(spark, tmp_path / "weekly_features"), *KEYS, "week_start"
    )
    weekly_sales = (
        summary[KEYS].merge(weekly)["weekly_sales"].to_numpy().reshape(-1, 419)
    )
    assert_allclose(summary["total_sales"], weekly_sales.sum(axis=1))
    assert_allclose(summary["holdout_sales"], weekly_sales[:, 406:418].sum(axis=1))
    assert (summary["mape_pct"].notna() == weekly_sales[:, 406:418].any(axis=1)).all()
    published = to_pandas(read_stored_table(spark, tmp_path / "sales_forecast"))
    assert_allclose(
        summary["predicted_total"], published.groupby(KEYS)["predicted_sales"].sum()
    )

    future_regressors = to_pandas(
        read_stored_table(spark, tmp_path / "future_regressors")
    )
    expected_regressors = to_pandas(
        run_sql(awkward, load_statements()["future_regressors_whole_week"])
    )
    assert len(future_regressors.merge(expected_regressors)) == len(modelled)


def test_stored_models_are_scored_without_training_data(spark, awkward, tmp_path):
    expected = production.holdout_accuracy(
        spark, awkward, tmp_path / "target"
    ).toArrow()
    holdout_lines = [
        line
        for line in made_up.invoice_lines()
        if line["date"] in DEFAULTS.holdout.days
    ]
    holdout_source = made_up.write_source(
        tmp_path / "recent", invoice_lines=holdout_lines
    )
    scores_df = production.holdout_accuracy(
        spark, holdout_source, tmp_path / "target", retrain=False
    )
    assert_same_rows(scores_df.toArrow(), expected, ordered=True)


def test_pipeline_runs_from_stored_tables_without_invoice_lines(
    spark, awkward, tmp_path
):
    target = tmp_path / "target"
    expected = production.holdout_accuracy(spark, awkward).toArrow()
    features.weekly_features(spark, awkward, target)
    lookup_source = made_up.write_source(tmp_path / "lists", invoice_lines=None)
    production.train_models(spark, lookup_source, target, from_weekly=True)
    scores_df = production.holdout_accuracy(
        spark, lookup_source, target, retrain=False, from_weekly=True
    )
    assert_same_rows(scores_df.toArrow(), expected)

    sort_keys = [*KEYS, "forecast_date"]
    baseline = to_pandas(
        production.publish_forecast(spark, lookup_source, target, from_weekly=True),
        *sort_keys,
    )
    model_files = list_data_files(target / "publishing_models")
    regressors_df = spark.read.parquet(str(target / "future_regressors"))
    regressors_df.replace(0, 1, "has_payday").write.parquet(
        scenario_path := str(tmp_path / "always_payday")
    )
    scenario_df = production.publish_forecast(
        spark, lookup_source, target, retrain=False, regressors=scenario_path
    )
    assert list_data_files(target / "publishing_models") == model_files

    models_df = spark.read.parquet(str(target / "publishing_models"))
    lifts_df = regressors_df.join(models_df, KEYS).selectExpr(
        *KEYS,
        "week_start AS forecast_date",
        "(1 - has_payday) * beta.has_payday AS lift",
    )
    delta = (
        to_pandas(scenario_df, *sort_keys)["predicted_sales"]
        - baseline["predicted_sales"]
    )
    assert_allclose(delta, baseline.merge(to_pandas(lifts_df))["lift"], atol=0.011)


def test_years_horizon_and_interval_level_are_configurable(spark, awkward):
    settings = Settings(
        2018, 2023, cutoff=day("2023-06-26"), horizon=20, level=0.8, paydays=(31,)
    )
    forecast = to_pandas(
        production.publish_forecast(spark, awkward, settings=settings), *KEYS
    )
    assert sorted(set(forecast["forecast_date"])) == list(settings.published)
    assert (
        settings.published.first == day("2024-01-01") and len(settings.published) == 20
    )
    assert np.isfinite(forecast[["lower_80", "upper_80"]]).all(axis=None)
