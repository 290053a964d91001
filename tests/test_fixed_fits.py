"""Test model fits that have no reference SQL against brute-force NumPy solutions."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.support import (
    KEYS,
    TRAINING_WEEKS,
    flag_weeks,
    run_sql,
    load_weekly_sales,
    to_pandas,
)

COEFFICIENTS = ["intercept", "holiday_effect", "payday_effect"]


def least_squares(design: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the OLS coefficients and residuals for each row of ``y``."""
    beta = np.linalg.lstsq(design, y.T)[0].T
    return beta, y - beta @ design.T


def arma_errors(u: np.ndarray, phi, theta) -> tuple[np.ndarray, np.ndarray]:
    """Return the ARMA(1, 1) SSE and last error for each series and candidate coefficient."""
    error = sse = 0
    for t in range(1, u.shape[1]):
        error = u[:, [t]] - phi * u[:, [t - 1]] - theta * error
        sse = sse + error**2
    return sse, error


@pytest.mark.job("regional_holiday_effects")
def test_regional_effects_match_joint_ols_on_linearly_independent_terms(source, result):
    weekly = load_weekly_sales(source)
    fits = to_pandas(result, *KEYS)
    holidays = run_sql(
        source, "FROM region_holidays WHERE holiday_region = 'US'"
    ).to_pandas()
    terms = dict(zip(["intercept", "has_holiday", "has_payday"], weekly.design.T))
    for name, dates in holidays.groupby("holiday_name")["holiday_date"]:
        terms[f"US:{name}"] = flag_weeks(dates)[:TRAINING_WEEKS]
    basis = {"intercept": terms["intercept"]}
    for name, values in terms.items():
        if (
            np.abs(least_squares(np.array([*basis.values()]).T, values[None])[1]).max()
            > 1e-8
        ):
            basis[name] = values
    effects = dict(
        zip(basis, least_squares(np.array([*basis.values()]).T, weekly.training)[0].T)
    )

    assert set(basis) < set(terms) == set(fits["term"])
    for name, group in fits.groupby("term"):
        assert (group["flagged_weeks"] == terms[name].sum()).all()
        assert_allclose(
            weekly.matrix(group, "effect")[:, 0], effects.get(name, np.nan), atol=1e-8
        )


@pytest.mark.job("fit_arima_011")
def test_arima_011_sse_is_no_worse_than_grid_search(source, result):
    weekly = load_weekly_sales(source)
    fits = to_pandas(result, *KEYS)
    y = weekly.training
    theta = weekly.matrix(fits, "theta")
    sse, last_error = arma_errors(y, 1, theta)
    assert_allclose(fits[["sse"]], sse)
    assert_allclose(fits[["next_forecast"]], y[:, -1:] + theta * last_error)
    assert (np.abs(theta) <= 0.99).all()
    assert (sse <= arma_errors(y, 1, np.linspace(-0.99, 0.99, 991))[0] * 1.00001).all()
    assert (fits.loc[weekly.is_constant, ["theta", "sse"]] == 0).all(axis=None)


@pytest.mark.job("fit_arma_errors")
def test_arma_errors_sse_is_no_worse_than_grid_search(source, result):
    weekly = load_weekly_sales(source)
    fits = to_pandas(result, *KEYS)
    _, u = least_squares(weekly.design, weekly.training)
    sse, _ = arma_errors(u, weekly.matrix(fits, "phi"), weekly.matrix(fits, "theta"))
    assert_allclose(fits[["sse"]], sse, atol=1e-9)
    assert (fits[["phi", "theta"]].abs() <= 0.99).all(axis=None)
    phi, theta = (
        axis.ravel() for axis in np.meshgrid(*2 * [np.linspace(-0.99, 0.99, 67)])
    )
    assert (sse <= arma_errors(u, phi, theta)[0] * 1.0001 + 1e-9).all()
    assert (fits.loc[weekly.is_constant, ["phi", "theta", "sse"]] == 0).all(axis=None)


@pytest.mark.job("fit_joint_ar1")
def test_joint_ar1_sse_is_no_worse_than_grid_search(source, result):
    weekly = load_weekly_sales(source)
    fits = to_pandas(result, *KEYS)
    y, x = weekly.training, weekly.design
    sse, _ = arma_errors(
        y - fits[COEFFICIENTS].to_numpy() @ x.T, weekly.matrix(fits, "phi"), 0
    )
    assert_allclose(fits[["sse"]], sse, atol=1e-9)
    assert (fits["phi"].abs() <= 0.99).all()
    for phi in np.linspace(-0.99, 0.99, 199):
        _, errors = least_squares(x[1:] - phi * x[:-1], y[:, 1:] - phi * y[:, :-1])
        assert (fits["sse"] <= (errors**2).sum(axis=1) * 1.00001).all()
    constant_fits = fits[weekly.is_constant]
    assert (constant_fits["intercept"] == y[weekly.is_constant, 0]).all()
    assert (constant_fits[[*COEFFICIENTS[1:], "phi", "sse"]] == 0).all(axis=None)


@pytest.mark.job("robust_regressor_effects")
def test_huber_loss_gradient_is_zero_at_fitted_coefficients(source, result):
    weekly = load_weekly_sales(source)
    fits = to_pandas(result, *KEYS)
    y = weekly.training
    x = weekly.design
    threshold = weekly.matrix(fits, "threshold")
    ols_residuals = least_squares(x, y)[1]
    assert_allclose(
        fits["threshold"], 1.345 * np.sqrt((ols_residuals**2).mean(axis=1)), atol=1e-9
    )
    r = y - fits[COEFFICIENTS].to_numpy() @ x.T
    loss = np.where(
        np.abs(r) <= threshold, r**2 / 2, threshold * (np.abs(r) - threshold / 2)
    )
    assert_allclose(fits["loss"], loss.sum(axis=1), atol=1e-9)
    assert (np.abs(np.clip(r, -threshold, threshold) @ x) <= 1e-3 * threshold).all()
    assert (fits.loc[weekly.is_constant, "intercept"] == y[weekly.is_constant, 0]).all()
