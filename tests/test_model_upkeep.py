"""Tests that models are refitted only when needed and without leaking future data."""

import numpy as np
import pyarrow.compute as pc
import pytest
from shelfcast.operators.panels import fill_gaps
from shelfcast.plans import model_upkeep
from shelfcast.plans.run import Run
from shelfcast.settings import DEFAULTS, Settings
from tests import awkward as made_up
from tests.support import KEYS, assert_same_rows, collect_sorted, run_sql
from tests.test_plans import get_query_plan

CHANGES_SQL = """
    SELECT store_number, category_name,
           CASE WHEN NOT bool_or(seen_early) THEN 'new' WHEN bool_or(late_sales != 0) THEN 'refit'
                ELSE 'kept' END AS action,
           count(*) FILTER (late_sales != 0) AS changed_weeks
    FROM (
        SELECT store_number, category_name, date_trunc('week', date),
               min(loaded_at) < '2024-10-08' AS seen_early,
               sum(sale_dollars) FILTER (loaded_at >= '2024-10-08') AS late_sales
        FROM invoice_lines
        WHERE date BETWEEN '2017-01-02' AND '2024-10-06'
          AND store_number || category_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
"""


def test_incremental_refit_matches_full_refit(spark, awkward, tmp_path):
    report = model_upkeep.refit_changed_series(spark, awkward, tmp_path).toArrow()
    expected = run_sql(awkward, CHANGES_SQL)
    assert set(expected["action"].to_pylist()) == {"new", "refit", "kept"}
    assert_same_rows(report.select(expected.column_names), expected)

    run = Run(spark, awkward)
    model_columns = [*KEYS, "p", "d", "q", "sigma2"]
    full_refit_df = run.auto_model.fit(
        run.flagged_panel(DEFAULTS.training), DEFAULTS.horizon
    )
    assert_same_rows(
        report.select(model_columns), full_refit_df.select(model_columns).toArrow()
    )

    remaining_lines = [
        line for line in made_up.invoice_lines() if line["store_number"] != "2"
    ]
    reduced_source = made_up.write_source(
        tmp_path / "smaller", invoice_lines=remaining_lines
    )
    run = Run(spark, reduced_source, target=tmp_path)
    models = run.warehouse.dated("models", time=None)
    model_upkeep.update_models(run, models, run.warehouse.table("learned_totals"))
    retained = report.filter(pc.field("store_number") != "2")
    assert_same_rows(
        models.read().select(model_columns).toArrow(), retained.select(model_columns)
    )


def test_challenger_is_promoted_only_if_drift_persists(spark, tmp_path):
    weeks = DEFAULTS.complete_weeks
    since_cutoff = np.arange(len(weeks)) - len(DEFAULTS.training)
    baseline = 500 + np.random.default_rng(3).normal(0, 10, len(weeks)).cumsum()
    baseline[since_cutoff >= 0] = baseline[since_cutoff == -1]
    series = {
        "lasting": baseline + 200 * (since_cutoff >= 0),
        "passing": baseline + 200 * np.isin(since_cutoff, range(4)),
        "steady": baseline,
    }
    lines = [
        made_up.make_line(week, store, "tea", dollars)
        for store, values in series.items()
        for week, dollars in zip(weeks, values)
    ]
    source = made_up.write_source(tmp_path / "source", invoice_lines=lines)
    target = tmp_path / "target"

    columns = "review_week store_number decision learned_through"
    reviews = collect_sorted(
        model_upkeep.retrain_on_drift(spark, source, target), columns
    )
    assert reviews == [
        ("2024-11-25", "lasting", "promoted", "2024-10-28"),
        ("2024-11-25", "passing", "rejected", "2024-09-30"),
        ("2024-11-25", "steady", "steady", "2024-09-30"),
        ("2024-12-23", "lasting", "steady", "2024-10-28"),
        ("2024-12-23", "passing", "steady", "2024-09-30"),
        ("2024-12-23", "steady", "steady", "2024-09-30"),
    ]
    serving_df = spark.read.parquet(str(target / "models_in_service"))
    assert collect_sorted(serving_df, "store_number last_period") == [
        row[1::2] for row in reviews[3:]
    ]
    assert (
        collect_sorted(model_upkeep.retrain_on_drift(spark, source, target), columns)
        == reviews
    )


def test_drift_retraining_does_not_shuffle_or_join_exploded_weeks(
    scaled_down, tmp_path, monkeypatch
):
    post_explode_plans = []

    def fill_gaps_spy(*args, **kwargs):
        filled_df = fill_gaps(*args, **kwargs)
        post_explode_plans.append(
            get_query_plan(filled_df).partition("Generate inline")[0]
        )
        return filled_df

    monkeypatch.setattr(model_upkeep, "fill_gaps", fill_gaps_spy)
    weeks = list(DEFAULTS.complete_weeks)
    lines = [made_up.make_line(week, "old", "tea", 100) for week in weeks]
    lines += [made_up.make_line(week, "new", "tea", 50) for week in weeks[-6:]]
    source = made_up.write_source(tmp_path, invoice_lines=lines)
    reviews_df = model_upkeep.retrain_on_drift(
        scaled_down, source, settings=Settings(horizon=8)
    )
    assert collect_sorted(reviews_df, "store_number decision") == [
        ("new", "enrolled"),
        ("old", "steady"),
    ]
    assert ["Exchange" in plan or "Join" in plan for plan in post_explode_plans] == [
        False,
        False,
    ]


def test_drift_reviews_continue_beyond_one_year_and_enroll_new_series(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(model_upkeep, "REVIEW_WEEKS", 20)
    weeks = list(DEFAULTS.complete_weeks)
    lines = [made_up.make_line(week, "old", "tea", 100) for week in weeks]
    lines += [made_up.make_line(week, "new", "tea", 50) for week in weeks[-30:]]
    source = made_up.write_source(tmp_path, invoice_lines=lines)
    reviews_df = model_upkeep.retrain_on_drift(
        spark, source, settings=Settings(cutoff=weeks[-61])
    )
    assert collect_sorted(reviews_df, "review_week store_number decision") == [
        (str(weeks[-21]), "old", "renewed"),
        (str(weeks[-1]), "new", "enrolled"),
        (str(weeks[-1]), "old", "renewed"),
    ]
