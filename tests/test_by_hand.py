"""Test jobs on small tables against manually calculated results."""

import pytest
from pytest import approx

from shelfcast.jobs import JOBS
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from tests.awkward import make_line, write_source
from tests.support import PAYDAY, collect_sorted, day

WEEK_BY_NUMBER = dict(enumerate(DEFAULTS.through_holdout, 1))
# No month has a day 32, so the regressions are intercept-only.
NO_FLAGS = Settings(paydays=(32,))

# Sales in dollars by week number; training ends with week 405.
SERIES = {
    "flat": dict.fromkeys(WEEK_BY_NUMBER, 10),
    "ramp": {n: n for n in WEEK_BY_NUMBER},
    "yearly": {n: n % 52 + 1 for n in WEEK_BY_NUMBER},
    "thirds": {n: n % 3 + 1 for n in WEEK_BY_NUMBER},
    "payday": {n: 10 + 5 * PAYDAY[n - 1] for n in WEEK_BY_NUMBER},
    "last": {405: 405},
    "sparse": {10: 100, 30: 200, 31: -5},
    "bulk": {1: 10, 9: 10, 18: 10, 26: 70},
    "nil": {7: 0},
}

# Stores 1 and 2 are modelled and 5 is only staged. A rule excludes the name STRAY for store 2.
LINES = [
    make_line(day("2020-01-06"), "1", "tea", 1, store_name="OLD"),
    make_line(day("2020-01-06"), "1", "tea", 1, store_name="OLD"),
    make_line(day("2020-01-07"), "1", "tea", 4, store_name="OLD"),
    make_line(day("2020-01-07"), "1", "tea", -4, store_name="NEW"),
    make_line(day("2024-10-07"), "1", "tea", -8, store_name="NEW"),
    make_line(day("2024-12-30"), "1", "tea", 16, store_name="new"),
    make_line(day("2020-01-06"), "2", "cola", None),
    make_line(day("2020-01-08"), "2", "cola", 32, store_name="STRAY"),
    make_line(day("2020-01-08"), "2", "cola", 64, store_name=None),
    make_line(day("2020-01-06"), "5", "tea", 128, bottles_sold=-1),
    make_line(day("2020-01-06"), "5", "soap", 256),
    make_line(day("2020-01-06"), "9", "tea", 512),
    make_line(day("2016-12-31"), "9", "tea", 1024),
    make_line(day("2020-01-06"), None, "tea", 2048),
]


@pytest.fixture(scope="module")
def series(tmp_path_factory) -> str:
    lines = [
        make_line(WEEK_BY_NUMBER[n], name, "tea", y)
        for name, ys in SERIES.items()
        for n, y in ys.items()
    ]
    plans = [
        dict(
            store_number=name,
            category_name="tea",
            week_start=week,
            has_holiday=0,
            has_payday=1,
        )
        for name, weeks in [
            ("payday", DEFAULTS.published),
            ("flat", [*DEFAULTS.published][1:]),
        ]
        for week in weeks
    ]
    source_dir = tmp_path_factory.mktemp("series")
    return write_source(
        source_dir, invoice_lines=lines, holiday_dates=[], regressor_plans=plans
    )


@pytest.fixture(scope="module")
def lines(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("lines"), invoice_lines=LINES)


def group_by_store(df, columns: str) -> dict[str, list[tuple]]:
    rows_by_store: dict[str, list[tuple]] = {}
    for store, *values in collect_sorted(df, f"store_number {columns}"):
        rows_by_store.setdefault(store, []).append(tuple(values))
    return rows_by_store


def test_staging_audit(spark, lines):
    assert collect_sorted(JOBS["staging_audit"](spark, lines)) == [
        ("1", "NEW", "tea", 2, "2020-01-07", "2024-10-07", -12),
        ("1", "OLD", "tea", 3, "2020-01-06", "2020-01-07", 6),
        ("1", "new", "tea", 1, "2024-12-30", "2024-12-30", 16),
        ("2", None, "cola", 1, "2020-01-08", "2020-01-08", 64),
        ("2", "SHOP 2", "cola", 1, "2020-01-06", "2020-01-06", None),
        ("2", "STRAY", "cola", 1, "2020-01-08", "2020-01-08", 32),
        ("5", "SHOP 5", "tea", 1, "2020-01-06", "2020-01-06", 128),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_sparsity_audit(spark, lines, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("shelfcast.plans.run.BROADCAST_BYTES", broadcast_bytes)
    assert collect_sorted(JOBS["sparsity_audit"](spark, lines)) == [
        ("1", "ONE", "tea", 2922, "2017-01-01", "2024-12-31", 10, 2919),
        ("2", None, "cola", 2922, "2017-01-01", "2024-12-31", 0, 2922),
        ("5", "FIVE", "tea", 2922, "2017-01-01", "2024-12-31", 128, 2921),
    ]


def test_reconcile_stages(spark, lines):
    assert collect_sorted(JOBS["reconcile_stages"](spark, lines)) == [
        ("edge_week", 1, 1, 16),
        ("excluded_name", 2, 1, 96),
        ("holdout", 1, 1, -8),
        ("no_key", 1, 0, 2048),
        ("not_modelled", 1, 1, 128),
        ("other_category", 1, 1, 256),
        ("other_store", 1, 1, 512),
        ("other_year", 1, 1, 1024),
        ("training", 5, 2, 2),
    ]


def test_scope_filters_apply_to_reconciliation_and_ranking(spark, lines):
    settings = Settings(stores=("1", "2"), categories=("cola",))
    outcomes = dict(
        collect_sorted(
            JOBS["reconcile_stages"](spark, lines, settings), "outcome line_count"
        )
    )
    assert (
        outcomes["other_store"],
        outcomes["other_category"],
        outcomes["training"],
    ) == (3, 6, 1)
    assert set(
        collect_sorted(
            JOBS["top_stores_in_scope"](spark, lines, settings), "store_number"
        )
    ) == {("2",)}


def test_store_name_history(spark, lines):
    names = group_by_store(
        JOBS["store_name_history"](spark, lines), "store_name name_role proposed_name"
    )
    roles = {"NEW": "current", "OLD": "former", "new": "stray"}
    assert names["1"] == [(name, role, "NEW") for name, role in roles.items()]
    assert names["2"] == [("SHOP 2", "former", "STRAY"), ("STRAY", "current", "STRAY")]


def test_validate_lines_quarantines_invalid_lines_with_failure_reason(
    spark, lines, tmp_path
):
    JOBS["validate_lines"](spark, lines, tmp_path)
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / f"checked_lines/kept={name}"))
        for name in ("valid", "quarantine")
    )
    expected_failures = [
        ("no_measure", None),
        ("no_store", 2048),
        ("sign_conflict", 128),
    ]
    assert collect_sorted(quarantine_df, "verdict sale_dollars") == expected_failures
    assert valid_df.count() == len(LINES) - len(expected_failures)


def test_fit_ar1_models(spark, series):
    columns = "intercept holiday_effect payday_effect phi sigma2 last_residual"
    no_flags = group_by_store(
        JOBS["fit_ar1_models"](spark, series, settings=NO_FLAGS), columns
    )
    # The residual is -1 for the first 404 weeks and 404 for the last week.
    assert no_flags["last"] == [
        approx((1, 0, 0, -1 / 404, (403 + 404**2 - 1 / 404) / 404, 404))
    ]
    assert no_flags["flat"] == [(10, 0, 0, 0, 0, 0)]
    with_flags = group_by_store(
        JOBS["fit_ar1_models"](spark, series), "intercept payday_effect sigma2"
    )
    assert with_flags["payday"] == [approx((10, 5, 0), abs=1e-9)]


def test_residual_whiteness(spark, series):
    df = JOBS["residual_whiteness"](spark, series, settings=NO_FLAGS)
    actual = group_by_store(df, "ljung_box is_white")
    # All errors but the last are equal, so the autocorrelation at lag k is -k / (403 * 404).
    statistic = (
        404 * 406 * sum((k / (403 * 404)) ** 2 / (404 - k) for k in range(1, 13))
    )
    assert actual["last"] == [(approx(statistic), True)]
    assert actual["flat"] == [(0, True)] and not actual["thirds"][0][1]


def test_baseline_holdout(spark, series):
    actual = group_by_store(
        JOBS["baseline_holdout"](spark, series), "method_name mae mase"
    )
    expected_mae = {"last_value": 6.5, "mean_52": 6.5 + 25.5, "seasonal_naive": 52}
    assert actual["ramp"] == [
        (method, approx(mae), approx(mae)) for method, mae in expected_mae.items()
    ]
    assert actual["flat"] == [(method, 0, None) for method in expected_mae]


def test_best_method_forecast(spark, series):
    df = JOBS["best_method_forecast"](spark, series).filter(
        "forecast_date = '2024-10-14'"
    )
    actual = group_by_store(df, "method_name validation_mae forecast_value")
    assert actual["ramp"] == [("last_value", 6.5, 405)]
    assert actual["flat"] == [("last_value", 0, 10)]
    assert actual["yearly"] == [("seasonal_naive", 0, 407 % 52 + 1)]


def test_intermittent_forecast(spark, series):
    columns = "demand_weeks smoothed_size smoothed_interval weekly_rate"
    actual = group_by_store(JOBS["intermittent_forecast"](spark, series), columns)
    assert actual["sparse"] == [approx((2, 110, 11, 10))]
    assert actual["nil"] == [(0, None, None, 0)]


def test_zero_sales_runs(spark, series):
    actual = group_by_store(
        JOBS["zero_sales_runs"](spark, series), "first_week zero_weeks run_kind"
    )
    expected = {
        "sparse": [(1, 9, "leading"), (11, 19, "inner"), (32, 374, "trailing")],
        "bulk": [(10, 8, "inner"), (27, 379, "trailing")],
        "last": [(1, 404, "leading")],
        "nil": [(1, 405, "whole")],
    }
    assert actual == {
        store: [(str(WEEK_BY_NUMBER[n]), *run) for n, *run in runs]
        for store, runs in expected.items()
    }


def test_bulk_order_stores(spark, series):
    columns = "order_weeks span_weeks median_order top_share is_bulk"
    actual = group_by_store(JOBS["bulk_order_stores"](spark, series), columns)
    assert actual["bulk"] == [(4, 26, 10, approx(0.9), True)]
    assert actual["sparse"] == [(2, 21, 150, 1, False)]
    assert (
        actual["flat"] == [(417, 417, 10, approx(42 / 417), False)]
        and "nil" not in actual
    )


def test_forecasts_valid_regressor_plans_and_rejects_invalid_ones(
    spark, series, tmp_path
):
    forecasts = JOBS["forecast_planned_regressors"](spark, series, tmp_path)
    assert collect_sorted(forecasts, "store_number predicted_sales") == 12 * [
        ("payday", approx(15))
    ]
    rejected = group_by_store(
        spark.read.parquet(str(tmp_path / "refused_plans")), "missing_weeks"
    )
    assert rejected == {
        name: [(1 if name == "flat" else 12,)] for name in {*SERIES} - {"payday"}
    }


def test_forecast_revisions(spark, tmp_path):
    runs = [
        ("2024-10-07 00:00:00", 90, 1, "2024-08-01"),
        ("2024-10-07 23:00:00", 100, 10, "2024-08-01"),
        ("2024-10-14 00:00:00", 7, 1, "2024-08-15"),
        *2 * [("2024-10-07 00:00:00", 116, 1, "2024-09-01")],
        ("2024-10-07 00:00:00", 114, None, "2024-09-15"),
        ("2024-10-07 00:00:00", 0, 1, "2024-10-01"),
    ]
    log = [dict(zip(schemas.FORECAST_LOG, ("1", "tea", *run))) for run in runs]
    revisions = JOBS["forecast_revisions"](
        spark, write_source(tmp_path, forecast_log=log)
    )
    expected = [(100, 16, False), (114, -114, None), (116, -2, True)]
    assert collect_sorted(revisions, "previous_value revision is_large") == expected
