"""Regression terms for the automatic model: trend, seasonality, holidays and regressors."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from shelfcast.kernels.arma import (
    deconvolve_in_place,
    select_differencing_order,
    innovations,
    add_unit_roots,
)
from shelfcast.kernels.cleaning import DISTURBANCES, find_disturbances

ALWAYS = "always"
MIN_OCCURRENCES = 2

# Errors scale with sales volume, so prediction intervals weight recent errors more heavily.
ERROR_HALF_LIFE_DAYS = 364

# Keep optional terms if their joint test statistic is this many standard deviations above its
# expected value under the null hypothesis.
SIGNIFICANCE_THRESHOLD = 2.33

# Ridge penalties relative to each term's sum of squares. The small penalty on optional terms favours
# user-supplied regressors when they are collinear with a regional holiday.
NO_PENALTY, TRIAL_PENALTY = 1e-11, 1e-2

# Residuals below this fraction of a series' magnitude are treated as rounding error.
RESIDUAL_TOLERANCE = 1e-8


class Season(NamedTuple):
    """A seasonality with a period of ``days`` days and a sine and cosine term per harmonic."""

    name: str
    days: float
    harmonics: Sequence[int]


class DesignMatrices(NamedTuple):
    """A design matrix of shape (time, term) per series. Series with identical terms share one.

    ``parts`` names the component that each term contributes to. Terms with the same label in
    ``groups`` are selected or dropped together.
    """

    values: Sequence[np.ndarray]
    parts: np.ndarray
    groups: np.ndarray

    def first(self, periods: int) -> list[np.ndarray]:
        """Return the first ``periods`` rows of each matrix. Shared matrices remain shared."""
        truncated = {id(x): x[:periods] for x in self.values}
        return [truncated[id(x)] for x in self.values]

    def split(self, beta: np.ndarray, names: Sequence[str]) -> dict[str, np.ndarray]:
        """Return the fitted contribution of each named component, with shape (time, series)."""
        mask = self.parts[:, None] == np.array(names)
        sums = np.stack(
            [x @ (mask * coefs[:, None]) for x, coefs in zip(self.values, beta)]
        )
        return dict(zip(names, sums.T))


@dataclass(frozen=True)
class CalendarTerms:
    """Calendar features for a model. ``holidays`` holds each holiday's sorted day numbers."""

    step: int
    seasons: Sequence[Season]
    holidays: Sequence[Sequence[int]]
    holiday_window: int

    def holiday_periods(self, last_day: np.ndarray, periods: int) -> np.ndarray:
        """Return a (time, series) mask of which of the last ``periods`` contain a holiday."""
        starts = [
            day - lag
            for days in self.holidays
            for day in days
            for lag in range(self.step)
        ]
        return np.isin(
            last_day + self.step * np.arange(1 - periods, 1)[:, None], starts
        )

    def design(
        self,
        observed: np.ndarray,
        trading: np.ndarray,
        last_day: np.ndarray,
        x: Sequence,
        ahead: int,
    ) -> DesignMatrices:
        """Build design matrices for the history and ``ahead`` future periods, where ``x`` is zero.

        Trend, seasonal and holiday terms apply only while a series is ``trading``. Seasons and
        holidays seen fewer than twice while trading are zeroed. The last trading state is carried
        forward, and periods in the other state get a separate level and ``former`` effects.
        """
        unique_idx, inverse = _factorize(
            np.vstack([observed, trading, last_day, *x]).T, np.ndarray.tobytes
        )
        observed, trading, last_day, *x = (
            a[..., unique_idx] for a in (observed, trading, last_day, *x)
        )
        offsets = np.arange(1 - len(observed), ahead + 1)[:, None]
        last_days, last_day_idx = np.unique(last_day, return_inverse=True)
        days = last_days + self.step * offsets
        n = trading.sum(axis=0)

        terms = [("level", "trend", np.broadcast_to(offsets, days.shape), 1 / n)]
        for name, period, harmonics in self.seasons:
            has_enough_history = n * self.step >= MIN_OCCURRENCES * period
            for harmonic, basis_func in product(harmonics, [np.sin, np.cos]):
                values = basis_func(2 * np.pi * harmonic * days / period)
                terms.append((name, f"{name} {harmonic}", values, has_enough_history))
        shifts = range(-self.holiday_window, self.holiday_window + 1)
        for dates, shift in product(self.holidays, shifts):
            start = days - shift * self.step
            is_holiday = np.searchsorted(dates, start + self.step) > np.searchsorted(
                dates, start
            )
            has_enough_history = (
                is_holiday[: len(observed), last_day_idx] & trading
            ).sum(axis=0) >= MIN_OCCURRENCES
            terms.append(
                (
                    "window" if shift else "regional",
                    f"holiday {shift}",
                    is_holiday,
                    has_enough_history,
                )
            )
        parts, groups, shared_values, scales = zip(*terms)

        is_former_state = observed & (trading != trading[-1])
        fixed_terms = [
            ("regressor", np.nan_to_num(regressor) * observed) for regressor in x
        ]
        fixed_terms += [
            ("former", values * is_former_state) for _, values in fixed_terms
        ]
        fixed_terms += [("level", is_former_state), ("level", observed)]
        values = np.zeros((len(n), len(days), len(fixed_terms) + len(terms)))
        values[:, : len(observed), : len(fixed_terms)] = np.stack(
            [term.T for _, term in fixed_terms], axis=-1
        )
        values[:, len(observed) :, len(fixed_terms) - 1] = 1
        calendar = values[..., len(fixed_terms) :]
        calendar[:] = np.stack(shared_values, axis=-1).swapaxes(0, 1)[last_day_idx]
        calendar *= np.stack(scales, axis=-1)[:, None]
        calendar[..., 0] += 1
        calendar[~np.pad(trading, [(0, ahead), (0, 0)], mode="edge").T] = 0
        matrices = list(values)
        return DesignMatrices(
            [matrices[i] for i in inverse],
            np.array([*(part for part, _ in fixed_terms), *parts]),
            np.array([*len(fixed_terms) * [ALWAYS], *groups]),
        )


def _factorize(
    items: Iterable, key: Callable[..., Hashable]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key and each item's index into those keys."""
    first_seen: dict[Hashable, int] = {}
    first_indices = [
        first_seen.setdefault(key(item), i) for i, item in enumerate(items)
    ]
    return np.unique(first_indices, return_inverse=True)


def _predict(x: Sequence[np.ndarray], beta: np.ndarray) -> np.ndarray:
    return np.stack([matrix @ coefs for matrix, coefs in zip(x, beta)], axis=1)


def _whiten(
    x: Sequence[np.ndarray], ar: np.ndarray, ma: np.ndarray
) -> list[np.ndarray]:
    """Whiten each design matrix with its series' ARMA filter, computing only the lags it uses.

    Shared matrices remain shared under identical AR filters, such as differencing or no filter.
    """
    unique_idx, inverse = _factorize(
        range(len(x)), lambda i: (id(x[i]), ar[:, i].tobytes())
    )
    unique_matrices = [x[i].copy() for i in unique_idx]
    for matrix, i in zip(unique_matrices, unique_idx):
        for lag in np.flatnonzero(ar[:, i]):
            matrix[lag + 1 :] -= ar[lag, i] * x[i][: -lag - 1]
    result = [unique_matrices[i] for i in inverse]
    ma_orders = ((ma != 0) * np.arange(1, len(ma) + 1)[:, None]).max(axis=0, initial=0)
    for order in set(ma_orders) - {0}:
        series_idx = np.flatnonzero(ma_orders == order)
        weights = ma[:, series_idx].repeat(x[0].shape[1], axis=1)
        filtered = deconvolve_in_place(
            np.hstack([result[i] for i in series_idx]), weights
        )
        for i, matrix in zip(series_idx, np.hsplit(filtered, len(series_idx))):
            result[i] = matrix
    return result


def fit_with_shrinkage(
    x: Sequence[np.ndarray], y: np.ndarray, n: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Fit least squares, dropping insignificant groups and applying James-Stein shrinkage.

    When series share a design matrix, its Gram matrix is computed and inverted only once.
    """
    unique_idx, matrix_idx = _factorize(x, id)
    gram = np.stack([x[i].T @ x[i] for i in unique_idx])
    moments = np.stack([target @ matrix for matrix, target in zip(x, y.T)])
    sum_squares = np.einsum("skk->sk", gram)
    term_idx = np.arange(len(groups))
    present = sum_squares > 0

    penalty = np.tile(
        np.where(groups == ALWAYS, NO_PENALTY, TRIAL_PENALTY), (len(n), 1)
    )
    # An absent term has an all-zero row and column, so only its diagonal needs a placeholder.
    ridge_gram = gram.copy()
    ridge_gram[:, term_idx, term_idx] += np.where(
        present, penalty[unique_idx] * sum_squares, 1.0
    )
    gram_inv = np.linalg.inv(ridge_gram)
    gram_inv[:, term_idx, term_idx] *= present
    selected = present[matrix_idx]
    beta = np.stack([gram_inv[i] @ moment for i, moment in zip(matrix_idx, moments)])
    sse = ((y - _predict(x, beta)) ** 2).sum(axis=0)
    sse = np.maximum(sse, (RESIDUAL_TOLERANCE * np.linalg.norm(y, axis=0)) ** 2)
    residual_var = sse / np.maximum(n - selected.sum(axis=1), 1)
    beta_var = (
        residual_var[:, None]
        * np.einsum("sjk,sjk->sj", gram_inv @ gram, gram_inv)[matrix_idx]
    )
    t_squared = np.divide(
        beta**2, beta_var, out=np.zeros_like(beta), where=beta_var > 0
    )
    for group in set(groups) - {ALWAYS}:
        in_group = groups == group
        count = np.maximum(selected[:, in_group].sum(axis=1), 1)
        excess = t_squared[:, in_group].sum(axis=1) / count - 1
        threshold = SIGNIFICANCE_THRESHOLD * np.sqrt(2 / count)
        selected[:, in_group] &= (excess > threshold)[:, None]
        penalty[:, in_group] = (1 / np.maximum(excess, threshold) + TRIAL_PENALTY**2)[
            :, None
        ]

    ridge = penalty * sum_squares[matrix_idx]
    counts = selected.sum(axis=1)
    beta = np.zeros_like(beta)
    for count in set(counts):
        series_idx = np.flatnonzero(counts == count)
        selected_idx = np.nonzero(selected[series_idx])[1].reshape(
            len(series_idx), count
        )
        coef_idx = series_idx[:, None], selected_idx
        systems = gram[
            matrix_idx[series_idx, None, None],
            selected_idx[:, :, None],
            selected_idx[:, None],
        ]
        systems[:, term_idx[:count], term_idx[:count]] += ridge[coef_idx]
        beta[coef_idx] = np.linalg.solve(systems, moments[coef_idx][..., None])[..., 0]
    return beta


def _get_fit_mask(y: np.ndarray) -> np.ndarray:
    """Return a mask of values to fit. The last period is always included so no series is empty."""
    observed = ~np.isnan(y)
    observed[-1] = True
    return observed


def _zero_negligible_residuals(residuals: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Zero the residuals of perfectly fitted series to avoid modelling rounding error."""
    return residuals * (
        np.abs(residuals).max(axis=0) > RESIDUAL_TOLERANCE * np.abs(y).max(axis=0)
    )


def remove_calendar_effects(
    terms: CalendarTerms, y: np.ndarray, trading: np.ndarray, last_day: np.ndarray, *x
) -> dict:
    """Subtract regressor, seasonal and holiday effects from ``y``, preserving any trend."""
    observed = _get_fit_mask(y)
    y = np.nan_to_num(y)
    trading = trading == 1
    design = terms.design(observed, trading, last_day, x, ahead=0)
    beta = fit_with_shrinkage(design.values, y, trading.sum(axis=0), design.groups)
    residuals = y - _predict(design.values, beta * (design.groups != "trend"))
    return {"u": np.where(observed, _zero_negligible_residuals(residuals, y), np.nan)}


def prepare_search(
    terms: CalendarTerms,
    clean: bool,
    shown: Sequence[str],
    y: np.ndarray,
    trading: np.ndarray,
    last_day: np.ndarray,
    *x,
) -> dict:
    """Return the ``adjusted`` series, its calendar residuals ``u`` and differencing order ``d``.

    The disturbances named in ``shown`` are also returned. Missing values are filled with zero,
    since those series use the fallback model anyway.
    """
    is_padding = np.isnan(trading)

    def fill_missing(values: np.ndarray) -> np.ndarray:
        return np.where(is_padding, np.nan, np.nan_to_num(values))

    y, *x = map(fill_missing, (y, *x))
    if clean:
        detected = find_disturbances(
            y, x, terms.holiday_periods(last_day, len(y)), terms.step
        )
    else:
        detected = dict.fromkeys(DISTURBANCES, 0.0)
    adjusted = y - detected["spike"] - detected["step"]
    u = remove_calendar_effects(terms, adjusted, trading, last_day, *x)["u"]
    disturbances = {name: fill_missing(detected[name]) for name in shown}
    return {
        "d": select_differencing_order(u),
        "u": u,
        "adjusted": adjusted,
        **disturbances,
    }


def fit_jointly(
    terms: CalendarTerms,
    horizon: int,
    d: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
    y: np.ndarray,
    trading: np.ndarray,
    last_day: np.ndarray,
    *x,
) -> dict:
    """Refit the terms by generalised least squares with the given ARIMA errors, then forecast.

    Components cover the history and the horizon. ``base`` combines level, trend and ARIMA errors.
    ``sigma2`` is the mean squared one-step error. ``se_path`` also accounts for the fitted terms.
    ``has_season`` flags which of the calendar's seasonalities were selected.
    """
    observed = _get_fit_mask(y)
    y = np.nan_to_num(y)
    trading = trading == 1
    n_history, n = len(y), observed.sum(axis=0)
    n_arma_terms = np.count_nonzero(ar, axis=0) + np.count_nonzero(ma, axis=0)
    ar = add_unit_roots(ar, d)
    design = terms.design(observed, trading, last_day, x, horizon)
    x_history = design.first(n_history)
    whitened = _whiten(x_history, ar, ma)
    beta = fit_with_shrinkage(
        whitened, innovations(y, ar, ma), trading.sum(axis=0), design.groups
    )
    errors = innovations(
        _zero_negligible_residuals(y - _predict(x_history, beta), y), ar, ma
    )
    # Exclude idle periods for series that are trading now, as they would understate the variance.
    variance_mask = observed & (trading | ~trading[-1])
    weights = variance_mask * 0.5 ** (
        np.arange(n_history)[::-1, None] * terms.step / ERROR_HALF_LIFE_DAYS
    )
    dof = np.maximum(n - np.count_nonzero(beta, axis=1) - n_arma_terms, 1)
    forecast_variance = np.average(errors**2, axis=0, weights=weights) * n / dof

    def simulate_arima(shocks: np.ndarray, periods: int) -> np.ndarray:
        """Run the ARIMA model forwards, with no further shocks after the given ones."""
        return innovations(
            np.pad(shocks, [(0, periods - len(shocks)), (0, 0)]), -ma, -ar
        )

    seasons = [season.name for season in terms.seasons]
    parts = design.split(beta, ["level", "regional", "window", *seasons])
    components = {
        "base": parts.pop("level") + simulate_arima(errors, n_history + horizon),
        **parts,
    }
    active = np.pad(observed, [(0, horizon), (0, 0)], constant_values=True)
    has_season = [(active & (parts[name] > 0)).any(axis=0) for name in seasons]
    psi = simulate_arima(np.ones((1, len(n))), horizon)
    return {
        "sigma2": (errors**2).sum(axis=0) / n,
        "effects": beta[:, design.parts == "regressor"].T,
        "has_season": np.array(has_season, dtype=bool).reshape(len(seasons), len(n)),
        "se_path": np.sqrt(forecast_variance * (psi**2).cumsum(axis=0)),
        "former_effects": beta[:, design.parts == "former"].T,
        "errors": np.where(observed, errors, np.nan),
        **{
            name: np.where(active, values, np.nan)
            for name, values in components.items()
        },
    }


def fit_paths(terms: CalendarTerms, horizon: int, *columns: np.ndarray) -> dict:
    """Run :func:`fit_jointly` and sum its components into forecast paths for the model table."""
    fit = fit_jointly(terms, horizon, *columns)
    seasons = [season.name for season in terms.seasons]

    def sum_forecasts(*components: str) -> np.ndarray:
        return sum(
            (fit[name][-horizon:] for name in components), np.zeros_like(fit["se_path"])
        )

    return {
        **{name: fit[name] for name in ["sigma2", "effects", "has_season", "se_path"]},
        "base_path": sum_forecasts("base", "regional", "window", *seasons),
        "seasonal_path": sum_forecasts(*seasons),
        "regional_path": sum_forecasts("regional"),
    }
