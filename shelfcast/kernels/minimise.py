"""Fixed-order model fits that have no closed form and require the global minimum of their loss."""

from collections.abc import Callable

import numpy as np

from shelfcast.kernels.arma import deconvolve

COEFFICIENT_BOUND = 0.99

# On a grid uniform in arcsin(coefficient), a sum of squares has roughly constant curvature. This
# many points bring it within 0.01% of each local minimum, before the best one is refined.
GRID_POINTS = 161
ZOOMS, ZOOM_POINTS = 5, 9

HUBER_TUNING = 1.345
HUBER_TOLERANCE = 1e-12


def _minimise_loss(
    loss_fn: Callable[[np.ndarray], np.ndarray], n_series: int
) -> np.ndarray:
    """Grid-search within +/-``COEFFICIENT_BOUND``; ``loss_fn`` scores a (trial, series) array."""
    max_angle = np.arcsin(COEFFICIENT_BOUND)
    angle, step_size = np.zeros(n_series), max_angle
    for n_points in [GRID_POINTS] + ZOOMS * [ZOOM_POINTS]:
        # Try the smallest offsets first, so that a flat loss leaves the coefficient at zero.
        offsets = np.array(sorted(range(-(n_points // 2), n_points // 2 + 1), key=abs))
        step_size /= n_points // 2
        trials = np.clip(angle + step_size * offsets[:, None], -max_angle, max_angle)
        angle = trials[loss_fn(np.sin(trials)).argmin(axis=0), np.arange(n_series)]
    return np.clip(np.sin(angle), -COEFFICIENT_BOUND, COEFFICIENT_BOUND)


def _lagged_pairs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the current and lag-1 values, both set to zero where either is missing."""
    both_observed = ~np.isnan(x[1:] + x[:-1])
    return np.where(both_observed, x[1:], 0.0), np.where(both_observed, x[:-1], 0.0)


def _centred_terms(y: np.ndarray, x: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Return intercept, ``x`` and median-centred ``y`` as (time, series, term), and the median."""
    median = np.nanmedian(y, axis=0)
    terms = np.stack([np.ones_like(y), *x, y - median], axis=-1)
    return np.where(np.isnan(y)[..., None], np.nan, terms), median


def _cross_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.transpose(1, 2, 0) @ right.transpose(1, 0, 2)


def _regress(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regress the last term on the others from their cross products; return coefficients and SSE.

    A term that is collinear with earlier ones gets a coefficient of 0.
    """
    swept = products.copy()
    for k in range(products.shape[-1] - 1):
        pivot = swept[..., k, k]
        is_independent = pivot > 1e-9 * products[..., k, k]
        pivot_row = (
            swept[..., k, :] / np.where(is_independent, pivot, np.inf)[..., None]
        )
        swept -= swept[..., :, k, None] * pivot_row[..., None, :]
        swept[..., k, :] = pivot_row
    return swept[..., :-1, -1], swept[..., -1, -1]


def _residuals(terms: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return terms[..., -1] - np.einsum("tsk,sk->ts", terms[..., :-1], beta)


def fit_ima(y: np.ndarray) -> dict:
    """Fit ARIMA(0, 1, 1) by conditional least squares."""
    diffs = np.subtract(*_lagged_pairs(y))

    def compute_sse(theta: np.ndarray) -> np.ndarray:
        error, total = np.zeros((2, *theta.shape))
        for diff in diffs:
            error = diff - theta * error
            total += error * error
        return total

    theta = _minimise_loss(compute_sse, y.shape[1])
    last_error = deconvolve(diffs, theta[None])[-1:].sum(axis=0)
    return {
        "theta": theta,
        "sse": compute_sse(theta),
        "next_forecast": y[-1] + theta * last_error,
    }


def fit_arma11(u: np.ndarray) -> dict:
    """Fit ARMA(1, 1) by conditional least squares. Given theta, the errors are linear in phi."""
    current, lagged = _lagged_pairs(u)

    def solve_phi(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, aa, ab, bb = np.zeros((5, *theta.shape))
        for value, lagged_value in zip(current, lagged):
            a, b = value - theta * a, lagged_value - theta * b
            aa += a * a
            ab += a * b
            bb += b * b
        phi = np.clip(
            ab / np.where(bb > 0, bb, np.inf), -COEFFICIENT_BOUND, COEFFICIENT_BOUND
        )
        return phi, aa - 2 * phi * ab + phi * phi * bb

    theta = _minimise_loss(lambda trials: solve_phi(trials)[1], u.shape[1])
    phi, _ = solve_phi(theta)
    errors = deconvolve(current - phi * lagged, theta[None])
    return {"phi": phi, "theta": theta, "sse": (errors**2).sum(axis=0)}


def fit_joint_ar1(y: np.ndarray, *x: np.ndarray) -> dict:
    """Fit a regression with AR(1) errors. Given phi, this is least squares on quasi-differences."""
    terms, median = _centred_terms(y, x)
    current, lagged = _lagged_pairs(terms)
    current_gram, cross_terms, lagged_gram = (
        _cross_products(current, current),
        _cross_products(current, lagged),
        _cross_products(lagged, lagged),
    )
    cross_terms = cross_terms + cross_terms.transpose(0, 2, 1)

    def regress(phi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phi = phi[..., None, None]
        return _regress(current_gram - phi * cross_terms + phi * phi * lagged_gram)

    phi = _minimise_loss(lambda trials: regress(trials)[1], y.shape[1])
    beta, _ = regress(phi)
    sse = (_residuals(current - phi[:, None] * lagged, beta) ** 2).sum(axis=0)
    return {
        "intercept": median + beta[:, 0],
        "effects": beta[:, 1:].T,
        "phi": phi,
        "sse": sse,
    }


def fit_huber(y: np.ndarray, *x: np.ndarray) -> dict:
    """Fit a Huber regression by iteratively reweighted least squares until the loss converges."""
    terms, median = _centred_terms(y, x)
    terms, n = np.nan_to_num(terms), (~np.isnan(y)).sum(axis=0)
    beta, _ = _regress(_cross_products(terms, terms))
    threshold = HUBER_TUNING * np.sqrt((_residuals(terms, beta) ** 2).sum(axis=0) / n)

    def compute_weights_and_loss(
        series_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        abs_errors = np.abs(_residuals(terms[:, series_idx], beta[series_idx]))
        clipped = np.minimum(abs_errors, threshold[series_idx])
        weights = np.divide(
            clipped, abs_errors, out=np.ones_like(clipped), where=abs_errors > 0
        )
        return weights, (clipped * (abs_errors - clipped / 2)).sum(axis=0)

    active = np.arange(len(n))
    weights, loss = compute_weights_and_loss(active)
    while len(active):
        beta[active], _ = _regress(
            _cross_products(terms[:, active] * weights[..., None], terms[:, active])
        )
        prev_loss = loss[active]
        weights, loss[active] = compute_weights_and_loss(active)
        still_active = prev_loss - loss[active] > HUBER_TOLERANCE * prev_loss
        active, weights = active[still_active], weights[:, still_active]
    intercept = median + beta[:, 0]
    effects = beta[:, 1:].T
    return {
        "intercept": intercept,
        "effects": effects,
        "threshold": threshold,
        "loss": loss,
    }
