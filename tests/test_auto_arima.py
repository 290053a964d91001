"""Tests for AutoArima on synthetic series with known parameters and on degenerate series."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from shelfcast.models.auto_arima import AutoArima, fit_models
from shelfcast.models.forecasting import forecast
from shelfcast.series import DAY, WEEKLY, SeriesSpec, Span
from shelfcast.settings import DEFAULTS
from tests.support import (
    CALENDAR,
    PAYDAY,
    day,
    flag_weeks,
    to_pandas,
    make_weekly_panel,
)

N, WEEKS, HORIZON = 100, 405, 12
T = np.arange(WEEKS + HORIZON)

FAIR_DATES = [date(year, 5, 20) for year in range(2017, 2025)] + [day("2024-11-20")]
HOLIDAY = flag_weeks(
    date(year, month, 10) for year in range(2017, 2025) for month in (3, 8, 12)
)[T]
FLAGS = {"has_payday": PAYDAY[T], "has_holiday": HOLIDAY}
MODEL = AutoArima(WEEKLY, tuple(FLAGS), {"fair": FAIR_DATES})


def make_noise(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(N, len(T)))


def simulate_ar1(shocks: np.ndarray, phi: float) -> np.ndarray:
    return np.array([np.convolve(row, phi**T)[: len(T)] for row in shocks])


CASES = {
    "regressors": 1000
    + 300 * HOLIDAY
    + 80 * PAYDAY[T]
    + simulate_ar1(50 * make_noise(1), 0.6),
    "moving average": 500
    + 20 * (make_noise(2) + 0.5 * np.roll(make_noise(2), 1, axis=1)),
    "random walk": 900 + (2 + 10 * make_noise(3)).cumsum(axis=1),
    "season": 1000 + 200 * np.sin(2 * np.pi * T * 7 / 365.25) + 30 * make_noise(4),
    "spike and step": 300 + 10 * make_noise(5) + 400 * (T == 100) + 80 * (T >= 250),
    "fair": 300 + 10 * make_noise(6) + 250 * flag_weeks(FAIR_DATES)[T],
}
CASES["higher paydays"] = CASES["regressors"] + 700 * PAYDAY[T]


@pytest.fixture(scope="module")
def fits(spark) -> dict[str, pd.DataFrame]:
    panel = make_weekly_panel(
        spark, np.vstack([*CASES.values()])[:, :WEEKS], CALENDAR, **FLAGS
    )
    models = to_pandas(MODEL.fit(panel, HORIZON), "store_number")
    models = models.join(pd.DataFrame(map(dict, models["beta"])))
    return {name: models[i * N : (i + 1) * N] for i, name in enumerate(CASES)}


def compute_predictions(models: pd.DataFrame) -> np.ndarray:
    effects = sum(np.outer(models[name], flag[WEEKS:]) for name, flag in FLAGS.items())
    return np.vstack(models["base_path"]) + effects


def test_recovers_regressor_effects_and_ar_coefficient(fits):
    models = fits["regressors"]
    assert_allclose(
        models[["has_holiday", "has_payday", "sigma2"]].median(), [300, 80, 2500], 0.05
    )
    ar1_models = models.query("p == 1 and d == 0 and q == 0")
    assert len(ar1_models) > N / 2
    assert np.median(np.vstack(ar1_models["ar"])) == pytest.approx(0.6, abs=0.05)


def test_recovers_ma_coefficient(fits):
    ma1_models = fits["moving average"].query("p == 0 and d == 0 and q == 1")
    assert len(ma1_models) > N / 2
    assert np.median(np.vstack(ma1_models["ma"])) == pytest.approx(0.5, abs=0.05)


def test_random_walk_is_differenced_and_standard_error_grows_with_sqrt_horizon(fits):
    models = fits["random walk"]
    assert (models["d"] == 1).mean() > 0.85
    assert_allclose(
        np.median(np.vstack(models["se_path"]), axis=0), 10 * np.sqrt(T[1:13]), 0.1
    )


def test_second_differencing_applies_to_integrated_random_walks_but_not_new_stores(
    spark,
):
    integrated_walks = make_noise(12)[:20].cumsum(axis=1).cumsum(axis=1)
    new_stores = (900 + 25 * (T - WEEKS + 11) + 100 * make_noise(13)[:20]) * (
        T >= WEEKS - 11
    )
    panel = make_weekly_panel(
        spark, np.vstack([integrated_walks, new_stores])[:, :WEEKS], CALENDAR
    )
    d = to_pandas(fit_models(panel, WEEKLY, clean=False), "store_number")["d"]
    assert (d[:20] == 2).mean() > 0.8 and (d[20:] < 2).all()


def test_detects_seasonality_only_in_seasonal_series(fits):
    assert all("yearly" in seasons for seasons in fits["season"]["seasons"])
    assert np.mean([len(seasons) > 0 for seasons in fits["fair"]["seasons"]]) < 0.3
    errors = CASES["season"][:, WEEKS:] - compute_predictions(fits["season"])
    assert np.sqrt((errors**2).mean()) < 33


def test_forecasts_short_yearly_peak_and_linear_trend(spark):
    is_december = np.array([week.month == 12 for week in CALENDAR])[T]
    values = np.array([500 + 300 * is_december, 100 + 5 * T]) + 10 * make_noise(14)[:2]
    models = fit_models(make_weekly_panel(spark, values[:, :WEEKS], CALENDAR), WEEKLY)
    peak_model, trend_model = models.orderBy("store_number").collect()
    assert np.mean(peak_model["base_path"], where=is_december[WEEKS:]) == pytest.approx(
        800, abs=60
    )
    assert_allclose(trend_model["base_path"], 100 + 5 * T[WEEKS:], atol=10)
    assert max(trend_model["se_path"]) < 13


def test_holiday_effect_is_estimated_not_removed_as_outlier(fits):
    lift = np.median(np.vstack(fits["fair"]["regional_path"]), axis=0)
    assert_allclose(lift, 250 * flag_weeks(FAIR_DATES)[T[WEEKS:]], 0.05)


def test_increasing_payday_sales_changes_only_payday_effect(spark):
    sales_masks = [
        T >= 0,
        T > 200,
        T < 300,
        make_noise(11)[0] > 0,
        make_noise(11)[1] > 2,
    ]
    values = (CASES["spike and step"][:5] * sales_masks)[:, :WEEKS]
    panel = make_weekly_panel(
        spark, np.vstack([values, values + PAYDAY[:WEEKS]]), CALENDAR, **FLAGS
    )
    models = MODEL.fit(panel, HORIZON).withColumn(
        "has_payday", F.col("beta.has_payday")
    )
    models = to_pandas(models, "store_number")
    before, after = models[:5], models[5:]
    assert_allclose(after["has_payday"], before["has_payday"] + 1, 1e-6)
    assert_allclose(
        np.vstack(after["base_path"]), np.vstack(before["base_path"]), atol=1e-6
    )


def test_series_with_inactive_periods_are_fitted_on_full_history(spark):
    summer = np.sin(2 * np.pi * T * 7 / 365.25) > 0.5
    values = (CASES["season"][0] + 100 * PAYDAY[T]) * np.array(
        [T > 230, T < 300, summer, T > 230]
    )
    # The fourth series differs from the first only by one early sale, in a payday week.
    values[3, PAYDAY.argmax()] = 900
    models = MODEL.fit(
        make_weekly_panel(spark, values[:, :WEEKS], CALENDAR, **FLAGS), horizon=30
    )
    opened_late, closed, seasonal, early_sale = models.orderBy("store_number").collect()
    assert opened_late["beta"]["has_payday"] == pytest.approx(100, abs=15)
    assert early_sale["sigma2"] > 1.5 * opened_late["sigma2"]
    assert (closed["status"], closed["n_obs"]) == ("fitted", WEEKS)
    assert closed["sigma2"] > 30**2 / 2 and min(closed["se_path"]) > 0
    assert_allclose(closed["base_path"], 0, atol=10)
    assert max(seasonal["base_path"]) > 800


def test_large_payday_effect_is_not_treated_as_spikes(fits):
    before = fits["regressors"]
    after = fits["higher paydays"]
    assert_allclose(after["has_payday"], before["has_payday"] + 700, 1e-6)
    assert_allclose(np.vstack(after["base_path"]), np.vstack(before["base_path"]), 1e-6)


@pytest.mark.parametrize("case", CASES)
def test_90_percent_intervals_have_near_nominal_coverage(fits, case):
    errors = np.abs(CASES[case][:, WEEKS:] - compute_predictions(fits[case]))
    assert 0.83 <= (errors <= 1.645 * np.vstack(fits[case]["se_path"])).mean() <= 0.95


def test_every_model_is_stationary_and_invertible(fits):
    for model in pd.concat(fits).itertuples():
        assert (len(model.ar), len(model.ma)) == (model.p, model.q) and model.converged
        assert (
            np.abs([*np.roots([1, *-model.ar]), *np.roots([1, *model.ma])]) < 1
        ).all()


def test_fit_is_independent_of_other_series_and_row_order(spark, fits):
    panel = make_weekly_panel(spark, CASES["regressors"][:4], CALENDAR, **FLAGS)
    # The fourth series starts later and ends later than the three that are compared.
    is_extended = (F.col("store_number") == "0003") & (
        F.col("week_start") > day("2017-01-09")
    )
    mixed = panel.where(is_extended | DEFAULTS.training.covers("week_start")).orderBy(
        "weekly_sales"
    )
    models = to_pandas(MODEL.fit(mixed, HORIZON), "store_number")[:3]
    assert_allclose(
        np.vstack(models["base_path"]), np.vstack(fits["regressors"]["base_path"][:3])
    )


@pytest.mark.parametrize("order", [(1, 1, 1), (0, 0, 0)])
def test_explicit_order_skips_order_search(spark, order):
    diffs = simulate_ar1(make_noise(10) + 0.4 * np.roll(make_noise(10), 1, axis=1), 0.5)
    panel = make_weekly_panel(spark, diffs.cumsum(axis=1)[:30], CALENDAR)
    models = to_pandas(fit_models(panel, WEEKLY, order=order, seasons=(), clean=False))
    assert (models[["p", "d", "q"]] == order).all(axis=None)
    estimates = np.median(
        np.hstack([np.vstack(models["ar"]), np.vstack(models["ma"])]), axis=0
    )
    assert_allclose(estimates, order[0] * [0.5] + order[2] * [0.4], atol=0.05)


def test_decompose_recovers_spike_level_shift_and_holiday_window(spark):
    pre_holiday = np.roll(flag_weeks(FAIR_DATES)[T], -1)
    values = (CASES["spike and step"] + 25 * pre_holiday)[:20, :WEEKS]
    model = AutoArima(WEEKLY, holidays={"fair": FAIR_DATES}, holiday_window=1)
    components = to_pandas(model.decompose(make_weekly_panel(spark, values, CALENDAR)))
    medians = components.groupby("week_start")[
        ["spike_part", "step_part", "window_part"]
    ].median()
    assert_allclose(medians["spike_part"], 400 * (T[:WEEKS] == 100), 0.05)
    assert_allclose(medians["step_part"], -80 * (T[:WEEKS] < 250), 0.1)
    assert_allclose(medians["window_part"], 25 * pre_holiday[:WEEKS], 0.2)


def test_degenerate_series_fall_back_to_mean_without_affecting_others(spark):
    values = np.tile(CASES["season"][0, :60], (9, 1))
    values[0], values[1], values[5, 7], values[6, 7], values[7] = (
        19.99,
        0,
        np.nan,
        np.inf,
        np.nan,
    )
    panel = make_weekly_panel(spark, values, CALENDAR, **FLAGS)
    store = F.col("store_number").cast("int")
    week = F.col("week_start")
    is_truncated = (store == 2) & (week > CALENDAR[2])
    is_gap = (store == 3) & (week == CALENDAR[9])
    duplicates = panel.where((store == 4) & (week == CALENDAR[9]))
    panel = panel.where(~is_truncated & ~is_gap).unionByName(duplicates)

    models = to_pandas(MODEL.fit(panel, 2), "store_number")
    assert models["status"].tolist() == 8 * ["fallback"] + ["fitted"]
    assert np.isfinite(np.hstack([*models["base_path"], *models["se_path"]])).all()
    assert_allclose(
        np.vstack(models["base_path"])[:3, 0], [19.99, 0, values[2, :3].mean()]
    )
    assert_allclose(models["sigma2"][:3], [0, 0, values[2, :3].var()])


def test_fits_daily_series_with_custom_columns_and_per_series_regressor(spark):
    days = Span(day("2024-01-01"), day("2024-07-14"), DAY)
    by_weekday = [0, 5, 10, 20, 60, 90, -30]
    price = np.random.default_rng(8).uniform(1, 3, (3, len(days)))
    signal = 200 + np.resize(by_weekday, len(days)) - 40 * price
    panel = make_weekly_panel(
        spark, signal + make_noise(9)[:3, : len(days)], days, price=price
    )
    panel = panel.drop("category_name").toDF("day", "shop", "units", "price")
    spec = SeriesSpec(("shop",), "day", "units", DAY)
    is_training = F.col("day") < days[-7]

    models = AutoArima(spec, ["price"]).fit(panel.where(is_training), horizon=7)
    forecasts = to_pandas(
        forecast(models, panel.drop("units"), spec, horizon=7), "shop", "step"
    )
    assert_allclose(forecasts["forecast_value"], signal[:, -7:].ravel(), atol=2)
