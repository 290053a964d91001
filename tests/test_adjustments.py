"""Tests for forecast routing, reconciliation and interval calibration."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from shelfcast.models.adjustments import interval_multipliers, reconcile
from shelfcast.models.benchmarks import croston_tsb
from shelfcast.operators.panels import period_totals
from shelfcast.series import WEEKLY
from shelfcast.settings import DEFAULTS
from shelfcast.sources import schemas
from shelfcast.statements import load_statements
from tests.support import (
    KEYS,
    collect_sorted,
    frame,
    run_sql,
    sales,
    load_weekly_sales,
    to_pandas,
)

with_edge_case_tables = pytest.mark.parametrize("source", ["awkward"], indirect=True)


def test_reconciliation_matches_weighted_least_squares(spark):
    values = np.array([10.0, 20, -5, 40])
    std_errors = np.array([1.0, 2, 3, 2])
    rows = [
        ("1", category, "2025-01-06", *estimates)
        for category, *estimates in zip("abcT", values, std_errors)
    ]
    forecasts_df = frame(
        spark, schemas.FORECAST_LOG, " ".join([*schemas.FORECAST_LOG][:5]), *rows
    )
    categories_df = forecasts_df.where("category_name != 'T'")
    total_df = forecasts_df.where("category_name = 'T'")
    reconciled = to_pandas(reconcile(categories_df, total_df, ["store_number"]), *KEYS)

    summing_matrix = np.vstack([np.eye(3), np.ones(3)])
    expected = np.linalg.lstsq(
        summing_matrix / std_errors[:, None], values / std_errors
    )[0]
    assert_allclose(reconciled["reconciled_value"], expected)
    assert_allclose(reconciled["reconciled_whole"], expected.sum())


@with_edge_case_tables
@pytest.mark.job("reconcile_store_forecasts")
def test_reconciled_forecasts_sum_to_store_total(source, result):
    weekly_sales = load_weekly_sales(source)
    forecasts = to_pandas(result, *KEYS, "forecast_date")
    constant_forecasts = weekly_sales.matrix(forecasts, "reconciled_value")[
        weekly_sales.is_constant
    ]
    assert (constant_forecasts == weekly_sales.holdout[weekly_sales.is_constant]).all()
    store_totals = forecasts.groupby(["store_number", "forecast_date"])[
        "reconciled_value"
    ].transform("sum")
    assert_allclose(
        store_totals, forecasts["reconciled_store_forecast"], atol=1e-9, equal_nan=False
    )


def test_interval_multiplier_is_conformal_quantile_of_all_historical_errors(spark):
    schema = dict.fromkeys(
        ["actual_sales", "forecast_value", "standard_error"], "double"
    )
    rows = [("many", (-1) ** n * n, 0, 10) for n in range(1, 201)] + [("many", 7, 0, 0)]
    rows += [("nine", n, 0, 1) for n in range(9)] + [
        ("eight", n, 0, 1) for n in range(8)
    ]
    rows += 20 * [("right", 0, 0, 0), ("wrong", 1, 0, 0)]
    history_df = frame(
        spark, {"kind": "string", **schema}, f"kind {' '.join(schema)}", *rows
    )
    assert collect_sorted(interval_multipliers(history_df, ["kind"], level=0.9)) == [
        ("eight", 8, None),
        ("many", 201, pytest.approx(18.2, abs=0.005)),
        ("nine", 9, 8.0),
        ("right", 20, 0.0),
        ("wrong", 20, None),
    ]


@pytest.mark.parametrize("source", ["shared"], indirect=True)
@pytest.mark.job("calibrate_intervals")
def test_calibrated_intervals_achieve_nominal_coverage_on_holdout(source, result):
    report = to_pandas(result)
    assert report["forecasts"].sum() == load_weekly_sales(source).holdout.size
    coverages = report[["normal_coverage", "calibrated_coverage"]]
    normal_error, calibrated_error = np.average(
        (coverages - 0.9).abs(), axis=0, weights=report["forecasts"]
    )
    assert calibrated_error < normal_error
    assert (
        0.88
        <= np.average(report["calibrated_coverage"], weights=report["forecasts"])
        <= 0.92
    )


@with_edge_case_tables
@pytest.mark.job("forecast_by_demand_class")
def test_selects_forecast_method_by_demand_class(source, result):
    weekly_sales = load_weekly_sales(source)
    forecasts = to_pandas(result, *KEYS, "forecast_date")
    assert (
        weekly_sales.matrix(forecasts, "actual_sales") == weekly_sales.holdout
    ).all()
    for name in ["demand_pattern_classes", "intermittent_forecast"]:
        forecasts = forecasts.merge(to_pandas(run_sql(source, load_statements()[name])))
    max_active_weeks_per_quarter = (
        (weekly_sales.training[:, -52:] > 0).reshape(-1, 4, 13).sum(axis=2).max(axis=1)
    )
    is_frequent = (forecasts["mean_interval"] < 1.32) | (
        max_active_weeks_per_quarter >= 10
    ).repeat(12)
    assert (
        len(forecasts) == result.num_rows
        and (is_frequent == (forecasts["method_name"] == "arima")).all()
    )
    demand_probability = np.zeros(len(weekly_sales.training))
    for has_sales in weekly_sales.training.T > 0:
        demand_probability += 0.1 * (has_sales - demand_probability)
    rates = demand_probability.repeat(12) * forecasts["smoothed_size"].fillna(0)
    assert_allclose(
        forecasts["forecast_value"][~is_frequent], rates[~is_frequent], atol=1e-9
    )
    assert is_frequent.any() and np.isfinite(forecasts["forecast_value"]).all()


def test_tsb_demand_rate_decays_after_sales_stop(spark):
    weeks = list(DEFAULTS.training)
    invoice_lines = [(week, "alive", "tea", 100) for week in weeks[::2]]
    invoice_lines += [(week, "dead", "tea", 100) for week in weeks[:-52:2]]
    totals_df = period_totals(sales(spark, *invoice_lines), WEEKLY)
    rates = dict(
        collect_sorted(
            croston_tsb(totals_df, WEEKLY, DEFAULTS.training),
            "store_number weekly_rate",
        )
    )
    assert rates["alive"] == pytest.approx(50, abs=3) and 0 < rates["dead"] < 0.5
