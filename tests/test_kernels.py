"""Tests for the NumPy kernels on edge-case series."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from shelfcast.kernels import arma, minimise, terms
from shelfcast.kernels.blocks import SERIES_PER_BLOCK, series_udf
from shelfcast.models.auto_arima import SEASONS
from tests.support import PAYDAY

T = np.arange(200)
FLAG = PAYDAY[T]
SHAPES = [
    0 * T,
    1 + 0 * T,
    T == 0,
    T == T[-1],
    T % 2,
    T,
    T**2,
    T > 99,
    1.05**T,
    np.sin(T),
    FLAG,
]
SERIES = np.array(SHAPES, dtype=float).T


def for_each_series(values: np.ndarray) -> np.ndarray:
    return np.tile(values[:, None], len(SHAPES))


def test_is_stable_matches_characteristic_roots():
    ar = np.random.default_rng(0).uniform(-1, 1, (4, 500))
    largest_root = np.array([np.abs(np.roots([1, *-column])).max() for column in ar.T])
    away_from_boundary = np.abs(largest_root - 1) > 0.01
    assert (arma.is_stable(ar) == (largest_root < 1))[away_from_boundary].all()


def test_add_unit_roots_applies_per_series_differencing_order():
    squares = np.tile(T[:, None] ** 2.0, 3)
    ar = arma.add_unit_roots(np.zeros((0, 3)), np.array([0, 1, 2]))
    differenced = arma.convolve(squares, -ar)
    assert_allclose(differenced[2:].T, [T[2:] ** 2, 2 * T[2:] - 1, 2 + 0 * T[2:]])
    assert_allclose(arma.deconvolve(differenced, -ar), squares)


@pytest.mark.parametrize(("scale", "d"), [(0.01, 0), (1, 1), (1e14, 2)])
@pytest.mark.parametrize("trading", [T >= 0, T > 40, T < 12])
def test_auto_fit_stays_finite_with_redundant_regressors(scale, d, trading):
    calendar = terms.CalendarTerms(
        7, SEASONS[:2], [range(-1400, 99, 365)], holiday_window=1
    )
    last_day = np.zeros(len(SHAPES), dtype=int)
    d = np.full(len(SHAPES), d)
    flags = map(for_each_series, [FLAG, FLAG, 0 * FLAG, 1 - FLAG])
    inputs = [scale * SERIES, for_each_series(trading), last_day, *flags]
    search = arma.search_orders(
        terms.remove_calendar_effects(calendar, *inputs)["u"], d, 5, other_terms=5
    )
    fit = terms.fit_jointly(calendar, 12, d, search["ar"], search["ma"], *inputs)
    assert all(np.isfinite(values).all() for values in fit.values())


def test_newton_step_calls_deconvolve_once(monkeypatch):
    errors = np.random.default_rng(3).normal(size=(50, 4))
    monkeypatch.setattr(arma, "deconvolve", Mock(wraps=arma.deconvolve))
    arma._newton_step(errors, np.full((2, 4), 0.3), np.ones((2, 4), dtype=bool))
    assert arma.deconvolve.call_count == 1


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [0.5], [0.5, 0], [0, 0.2], [0.5, -0.2, 0.1]]
)
@pytest.mark.parametrize("periods", [1, 2, 30])
def test_filters_match_numpy_convolution(weights, periods):
    x = SERIES[:periods]
    block_weights = for_each_series(np.array(weights, dtype=float))
    expected = np.array(
        [np.convolve(column, [1, *weights])[:periods] for column in x.T]
    ).T
    assert_allclose(arma.convolve(x, block_weights), expected, atol=1e-12)
    assert_allclose(arma.deconvolve(expected, block_weights), x, atol=1e-12)


@pytest.mark.parametrize(
    "width", [1, arma.FEW_SERIES_THRESHOLD - 1, arma.FEW_SERIES_THRESHOLD]
)
@pytest.mark.parametrize("periods", [3, 16, 405])
def test_deconvolve_inverts_convolve_for_narrow_and_wide_blocks(width, periods):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(periods, width))
    weights = rng.uniform(-0.2, 0.2, (5, width))
    assert_allclose(arma.deconvolve(arma.convolve(x, weights), weights), x, atol=1e-12)


def test_deconvolve_avoids_per_period_loop_for_narrow_blocks(monkeypatch):
    monkeypatch.setattr(arma, "np", Mock(wraps=np))
    arma.deconvolve(np.ones((900, 2)), np.full((1, 2), 0.5))
    assert len(arma.np.mock_calls) < 100


def test_batched_calendar_fit_deduplicates_inversions_and_matches_individual_fits(
    monkeypatch,
):
    calendar = terms.CalendarTerms(
        7, SEASONS[:2], [range(-1400, 99, 365)], holiday_window=1
    )
    y = SERIES + np.random.default_rng(5).normal(size=SERIES.shape)
    trading = for_each_series(1.0 + 0 * T)
    flags = for_each_series(1.0 * FLAG)
    last_day = np.zeros(len(SHAPES), dtype=int)
    trading[:30, 1], flags[:, 2], last_day[3] = 0, FLAG[::-1], 7
    y[:20, 4] = trading[:20, 4] = flags[:20, 4] = np.nan
    inputs = y, trading, last_day, flags
    monkeypatch.setattr(np.linalg, "inv", Mock(wraps=np.linalg.inv))
    batched = terms.remove_calendar_effects(calendar, *inputs)["u"]
    assert sum(len(call.args[0]) for call in np.linalg.inv.call_args_list) == 5
    for i in range(len(SHAPES)):
        individual = terms.remove_calendar_effects(
            calendar, *(values[..., [i]] for values in inputs)
        )["u"]
        assert_allclose(batched[:, [i]], individual, atol=1e-6)


def test_joint_fit_deduplicates_inversions_for_identical_filters(monkeypatch):
    calendar = terms.CalendarTerms(
        7, SEASONS[:2], [range(-1400, 99, 365)], holiday_window=1
    )
    y = SERIES + np.random.default_rng(6).normal(size=SERIES.shape)
    d, last_day = np.zeros((2, len(SHAPES)), dtype=int)
    ar, ma = np.zeros((2, 1, len(SHAPES)))
    d[:4], ar[0, 4], ma[0, 0] = 1, 0.5, -0.4
    inputs = (
        d,
        ar,
        ma,
        y,
        for_each_series(1.0 + 0 * T),
        last_day,
        for_each_series(1.0 * FLAG),
    )
    monkeypatch.setattr(np.linalg, "inv", Mock(wraps=np.linalg.inv))
    batched = terms.fit_jointly(calendar, 3, *inputs)
    assert sum(len(call.args[0]) for call in np.linalg.inv.call_args_list) == 4
    for i in range(len(SHAPES)):
        individual = terms.fit_jointly(
            calendar, 3, *(values[..., [i]] for values in inputs)
        )
        for name, values in individual.items():
            assert_allclose(batched[name][..., [i]], values, atol=1e-6, err_msg=name)


def test_fit_paths_returns_forecast_paths_without_history():
    calendar = terms.CalendarTerms(
        7, SEASONS[:2], [range(-1400, 99, 365)], holiday_window=1
    )
    zeros = np.zeros(len(SHAPES), dtype=int)
    zero_coefs = np.zeros((1, len(SHAPES)))
    inputs = (
        calendar,
        12,
        zeros,
        zero_coefs,
        zero_coefs,
        SERIES,
        for_each_series(1.0 + 0 * T),
        zeros,
    )
    paths = terms.fit_paths(*inputs)
    full_fit = terms.fit_jointly(*inputs)
    assert all(values.size <= 12 * len(SHAPES) for values in paths.values())
    seasonal = full_fit["yearly"] + full_fit["quarterly"]
    expected_base = (
        full_fit["base"] + full_fit["regional"] + full_fit["window"] + seasonal
    )
    assert_allclose(paths["base_path"], expected_base[-12:], atol=1e-12)
    assert_allclose(paths["seasonal_path"], seasonal[-12:])
    assert_allclose(paths["regional_path"], full_fit["regional"][-12:])


def test_search_orders_reports_convergence(monkeypatch):
    shocks = np.random.default_rng(2).normal(size=(300, 5))
    args = shocks[1:] + 0.8 * shocks[:-1], np.zeros(5, dtype=int), 3, 1
    assert arma.search_orders(*args)["settled"].all()
    monkeypatch.setattr(arma, "MOST_STEPS", 1)
    assert not arma.search_orders(*args)["settled"].any()


@pytest.mark.parametrize("kernel", [minimise.fit_joint_ar1, minimise.fit_huber])
def test_nan_padding_does_not_affect_fit(kernel):
    y = SERIES + np.random.default_rng(1).normal(size=SERIES.shape)
    unpadded_fit = kernel(y[50:], for_each_series(FLAG)[50:])
    y[:50] = np.nan
    for name, values in kernel(y, for_each_series(FLAG)).items():
        assert_allclose(values, unpadded_fit[name], rtol=1e-4, atol=1e-4, err_msg=name)


def test_series_udf_round_trips_ragged_arrays(spark):
    echo_udf = series_udf(
        lambda y: {"y": y, "last": y[-1]}, "y array<double>, last double"
    )
    array_col = F.sequence("id", F.col("id") + F.col("id") % 5).cast("array<double>")
    df = spark.range(2 * SERIES_PER_BLOCK + 1, numPartitions=1).select(
        array_col, echo_udf(array_col)
    )
    assert all(
        tuple(returned) == (original, original[-1])
        for original, returned in df.collect()
    )


def test_series_udf_yields_blocks_lazily(spark):
    kernel = Mock(side_effect=lambda y: {"last": y[-1]})
    blocks = series_udf(kernel, "last double", block=4).func(
        iter([pa.array(10 * [[1.0, 2.0]])])
    )
    assert (len(next(blocks)), kernel.call_count) == (4, 1)
    assert [len(block) for block in blocks] == [4, 2]
