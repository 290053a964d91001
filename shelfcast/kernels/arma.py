"""ARMA recursions over a block of series.

Arrays have time on the first axis and series on the last, so each recursion step is vectorised
across the block. Values before the first period are treated as zero. The model is
``x[t] = ar[0] x[t-1] + ... + e[t] + ma[0] e[t-1] + ...``.
"""

from math import ceil, isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.functions.sequences import KPSS_CRITICAL_VALUE, KPSS_LAGS

# Convergence tolerance on the relative change in error, and the iteration limit. A fit that is
# still changing at the limit is reported as not converged.
SETTLED, MOST_STEPS = 1e-4, 200

# Keeps the step finite when AR and MA terms cancel each other.
DAMPING = 1e-4

STABILITY_LIMIT = 0.995

# Variance floor: a fit below it is treated as perfect and stops iterating. Also keeps AICc finite.
MIN_VARIANCE = 1e-24

# With fewer series than this, the overhead of a recursion step exceeds its compute time.
FEW_SERIES_THRESHOLD = 200


def candidate_orders(max_order: int) -> list[tuple[int, int]]:
    """List every ``(p, q)`` with ``p + q <= max_order``, sorted by total order and then ``p``."""
    return [(p, order - p) for order in range(max_order + 1) for p in range(order + 1)]


def convolve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply ``x`` by the lag polynomial ``1 + weights[0] B + weights[1] B^2 + ...``."""
    weights = _trim_unused_lags(weights)
    max_lag = len(weights)
    polynomial = np.vstack([weights[::-1], np.ones(x.shape[1])])
    result = np.empty(x.shape)
    for n_obs in range(1, min(max_lag, len(x)) + 1):
        np.einsum("ls,ls->s", x[:n_obs], polynomial[-n_obs:], out=result[n_obs - 1])
    if len(x) > max_lag:
        windows = sliding_window_view(x, max_lag + 1, axis=0)
        np.einsum("tsl,ls->ts", windows, polynomial, out=result[max_lag:])
    return result


def deconvolve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply the inverse of :func:`convolve`."""
    return deconvolve_in_place(np.array(x, dtype=float, order="C"), weights)


def deconvolve_in_place(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply :func:`deconvolve` in place, overwriting ``x``."""
    weights = _trim_unused_lags(weights[: len(x)])
    if len(weights):
        (
            _deconvolve_chunked
            if x.shape[1] < FEW_SERIES_THRESHOLD
            else _deconvolve_sequential
        )(x, weights)
    return x


def _deconvolve_sequential(x: np.ndarray, weights: np.ndarray) -> None:
    # This is a hot loop during fitting, so it avoids allocation and slicing.
    periods, buffer = list(x), np.empty(x.shape[1])
    lag_weights = list(enumerate(weights, start=1))[::-1]
    for t, current in enumerate(periods):
        for lag, weight in lag_weights:
            if lag <= t:
                current -= np.multiply(weight, periods[t - lag], buffer)


def _deconvolve_chunked(x: np.ndarray, weights: np.ndarray) -> None:
    """Deconvolve all time chunks at once from zero state, then propagate state between chunks."""
    max_lag, n_series = weights.shape
    chunk_size = max(isqrt(len(x)), max_lag)
    n_chunks = ceil(len(x) / chunk_size)
    chunks = np.zeros((n_chunks + max_lag, chunk_size, n_series))
    flat_view = chunks.reshape(-1, n_series)[: len(x)]
    flat_view[:] = x
    # The extra chunks become the impulse responses for each of the periods preceding a chunk.
    for offset in range(max_lag):
        chunks[-1 - offset, : max_lag - offset] = -weights[offset:]
    stacked = chunks.swapaxes(0, 1).reshape(chunk_size, -1)
    _deconvolve_sequential(stacked, np.tile(weights, len(chunks)))
    chunks[:] = stacked.reshape(chunk_size, -1, n_series).swapaxes(0, 1)
    for prev_chunk, chunk in zip(chunks, chunks[1:n_chunks]):
        chunk += np.einsum("lts,ls->ts", chunks[n_chunks:], prev_chunk[-max_lag:])
    x[:] = flat_view


def _trim_unused_lags(weights: np.ndarray) -> np.ndarray:
    """Drop trailing lags whose weights are zero for every series."""
    max_lag = np.flatnonzero(weights.any(axis=1)).max(initial=-1) + 1
    return np.ascontiguousarray(weights[:max_lag])


def _dot_per_series(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product over time for each series."""
    return np.einsum("ts,ts->s", left, right)


def innovations(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead prediction errors of ``x``."""
    return deconvolve_in_place(convolve(x, -ar), ma)


def add_unit_roots(ar: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Return the AR coefficients after multiplying each series' AR polynomial by ``(1 - B)^d``."""
    polynomial = np.vstack([np.ones(len(d)), -ar, np.zeros((d.max(), len(d)))])
    for i in range(d.max()):
        polynomial = convolve(polynomial, -1.0 * (d > i)[None])
    return -polynomial[1:]


def select_differencing_order(u: np.ndarray) -> np.ndarray:
    """Select the order by KPSS, differencing twice only if that reduces the sum of squares.

    A single jump near the end can fail the test twice, and would then be extrapolated as a trend.
    """
    diffs = np.diff(u, axis=0, prepend=np.nan)
    filled = np.nan_to_num(diffs)
    is_persistent = 2 * _dot_per_series(filled[1:], filled[:-1]) > _dot_per_series(
        filled, filled
    )
    return (
        _is_nonstationary(u) * (1 + (is_persistent & _is_nonstationary(diffs)))
    ).astype(np.int32)


def _is_nonstationary(x: np.ndarray) -> np.ndarray:
    """Check if KPSS (Bartlett weights) rejects level stationarity; false for a constant series."""
    is_observed = ~np.isnan(x)
    n = np.maximum(is_observed.sum(axis=0), 1)
    x = np.nan_to_num(x - x[-1])
    x -= is_observed * x.sum(axis=0) / n
    long_run_sum = _dot_per_series(x, x)
    partial_sums = x.cumsum(axis=0)
    for lag in range(1, KPSS_LAGS + 1):
        long_run_sum += (
            2 * (1 - lag / (KPSS_LAGS + 1)) * _dot_per_series(x[lag:], x[:-lag])
        )
    return (
        _dot_per_series(partial_sums, partial_sums)
        > KPSS_CRITICAL_VALUE * n * long_run_sum
    )


def is_stable(ar: np.ndarray) -> np.ndarray:
    """Check if all roots lie outside the unit circle, using the Schur-Cohn step-down test."""
    stable = np.ones(ar.shape[1], dtype=bool)
    while len(ar):
        stable &= np.abs(ar[-1]) < STABILITY_LIMIT
        reflection = np.where(stable, ar[-1], 0.0)
        ar = (ar[:-1] + reflection * ar[:-1][::-1]) / (1 - reflection**2)
    return stable


def fit_arma(
    x: np.ndarray, level: np.ndarray, start: np.ndarray, is_free: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine stable coefficients with damped Gauss-Newton steps on the squared innovations.

    ``x`` contains an unknown multiple of ``level``, which is estimated jointly. ``start`` has equal
    numbers of AR and MA rows, and ``is_free`` marks those to estimate for each series. A step is
    accepted only if it lowers the error and keeps the model stationary and invertible. Returns the
    coefficients, the sum of squared innovations, and the indices of series that did not converge.
    """
    best = start.copy()
    errors = _compute_residuals(x, level, best)
    sse = _dot_per_series(errors, errors)
    step_size = np.ones_like(sse)
    step = np.zeros_like(best)
    updated = active = np.flatnonzero(sse > MIN_VARIANCE)
    errors = errors.take(updated, axis=1)
    for _ in range(MOST_STEPS):
        if not len(active):
            break
        # Series whose step was rejected backtrack along the same direction.
        if len(updated):
            step[:, updated] = _newton_step(
                errors, best[:, updated], is_free[:, updated]
            )
        trial = best[:, active] + step_size[active] * step[:, active]
        ar, ma = np.split(trial, 2)
        is_feasible = is_stable(ar) & is_stable(-ma)
        feasible = active[is_feasible]
        gain = np.zeros(len(active))
        errors = _compute_residuals(
            x.take(feasible, axis=1),
            level.take(feasible, axis=1),
            trial[:, is_feasible],
        )
        gain[is_feasible] = 1 - _dot_per_series(errors, errors) / sse[feasible]
        improved = gain > 0
        best[:, active[improved]] = trial[:, improved]
        sse[active[improved]] *= 1 - gain[improved]
        step_size[active] = np.where(
            improved, np.minimum(2 * step_size[active], 1), step_size[active] / 3
        )
        # At the stability boundary, a fit has converged when even a tiny step would cross it.
        still_active = np.where(is_feasible, np.abs(gain), step_size[active]) > SETTLED
        still_active &= sse[active] > MIN_VARIANCE
        errors = errors.compress((improved & still_active)[is_feasible], axis=1)
        updated = active[improved & still_active]
        active = active[still_active]
    return best, sse, active


def _compute_residuals(
    x: np.ndarray, level: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    ar, ma = np.split(coefficients, 2)
    errors = innovations(x, ar, ma)
    level_effect = innovations(level, ar, ma)
    level_effect *= _dot_per_series(level_effect, errors) / _dot_per_series(
        level_effect, level_effect
    )
    return np.subtract(errors, level_effect, out=errors)


def _newton_step(
    errors: np.ndarray, coefficients: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    ar, ma = np.split(coefficients, 2)
    filtered_errors = np.hsplit(
        deconvolve(np.hstack([errors, errors]), np.hstack([-ar, ma])), 2
    )
    # Each derivative is the filtered errors at the coefficient's lag, stored without leading zeros.
    jacobian = [
        filtered[:-lag] for filtered in filtered_errors for lag in range(1, len(ar) + 1)
    ]

    def dot_right_aligned(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = min(len(left), len(right))
        return _dot_per_series(
            left[len(left) - overlap :], right[len(right) - overlap :]
        )

    free_indices = np.flatnonzero(is_free.any(axis=1))
    gradient = np.zeros(is_free.shape)
    hessian = np.zeros((len(is_free), *is_free.shape))
    for i in free_indices:
        gradient[i] = dot_right_aligned(jacobian[i], errors) * is_free[i]
        for j in free_indices[free_indices <= i]:
            hessian[i, j] = hessian[j, i] = (
                dot_right_aligned(jacobian[i], jacobian[j]) * is_free[i] * is_free[j]
            )
    hessian += (
        DAMPING * _dot_per_series(errors, errors) * np.eye(len(is_free))[..., None]
    )
    return np.linalg.solve(hessian.T, gradient.T[..., None])[..., 0].T


def search_orders(
    u: np.ndarray,
    d: np.ndarray,
    max_order: int,
    other_terms: int,
    fixed_p: int | None = None,
) -> dict:
    """Search stepwise for the ARMA orders that minimise AICc for ``u`` differenced ``d`` times.

    Starting from white noise, each step tries one more AR or MA term until AICc stops improving.
    Every candidate is scored on all periods of the series. ``aicc`` is ordered like
    :func:`candidate_orders` and is infinite for orders that were not tried. Setting ``fixed_p``
    disables selection: the result has that many AR terms out of ``max_order``.
    """
    is_observed = ~np.isnan(u)
    n = is_observed.sum(axis=0)
    # Drift is handled by the regression; here it would be mistaken for persistent errors.
    time = is_observed * (is_observed.cumsum(axis=0) - (n + 1) / 2)
    u = np.nan_to_num(u)
    u -= (
        (d > 0)
        * time
        * (time * u).sum(axis=0)
        / np.maximum((time * time).sum(axis=0), 1)
    )
    empty_coefs = np.zeros((0, len(d)))
    diff_weights = -add_unit_roots(empty_coefs, d)
    x = convolve(u, diff_weights)
    level = convolve(1.0 * is_observed, diff_weights)

    def aicc(sse: np.ndarray, n_obs: np.ndarray, order: int) -> np.ndarray:
        n_params = order + other_terms + 1
        deviance = n_obs * (
            np.log(2 * np.pi * np.maximum(sse / n_obs, MIN_VARIANCE)) + 1
        )
        return deviance + 2 * n_params * n_obs / np.maximum(n_obs - n_params - 1, 1)

    orders = candidate_orders(max_order)
    scores = np.full((len(orders), len(d)), np.inf)
    scores[0] = aicc((_compute_residuals(x, level, empty_coefs) ** 2).sum(axis=0), n, 0)
    p, q = np.zeros((2, len(d)), dtype=np.int32)
    ar, ma = np.zeros((2, max_order, len(d)))
    active = np.arange(len(d))
    converged = np.ones(len(d), dtype=bool)
    for order in range(1, max_order + 1):
        p_increments = [0, 1] if fixed_p is None else [order <= fixed_p]
        if fixed_p is not None:
            scores[:] = np.inf
        series_idx = np.tile(active, len(p_increments))
        trial_p = p[series_idx] + np.repeat(p_increments, len(active))
        lags = np.arange(order)[:, None]
        is_free = np.vstack([lags < trial_p, lags < order - trial_p])
        start = np.vstack([ar[:order], ma[:order]]).take(series_idx, axis=1)
        trial_inputs = x.take(series_idx, axis=1), level.take(series_idx, axis=1)
        fitted, sse, unconverged = fit_arma(*trial_inputs, start, is_free)
        converged[series_idx[unconverged]] = False
        order_idx = orders.index((0, order)) + trial_p
        scores[order_idx, series_idx] = aicc(sse, n[series_idx], order)

        is_best = scores.argmin(axis=0)[series_idx] == order_idx
        active = series_idx[is_best]
        p[active], q[active] = trial_p[is_best], order - trial_p[is_best]
        ar[:order, active], ma[:order, active] = np.split(fitted[:, is_best], 2)
    return {"p": p, "q": q, "ar": ar, "ma": ma, "aicc": scores, "settled": converged}
