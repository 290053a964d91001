"""Spikes and level shifts in a block of gap-free series, by time and series.

The rules are those of ``clean_spikes`` and ``adjust_level_shifts``. A sliding window aggregates its
whole frame anew for each row, which would cost more than the fit that the cleaning prepares.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np

from shelfcast.models.regression import COLLINEARITY_TOLERANCE
from shelfcast.operators.decomposition import SEASON_SLACK, SIGMA_PER_MAD
from shelfcast.series import DAY, WEEK, WEEKS_PER_YEAR

# Spikes and shifts must be plainer here than in a report, because the season is still in the data
# and a false finding harms the forecast. Sales among mostly empty periods are not spikes.
SPIKE_WIDTH = 6
SPIKE_SIGMAS = 6
SPIKE_BUSY_SHARE = 0.75
SHIFT_WIDTH, SHIFT_SIGMAS = 13, 5

DISTURBANCES = ("spike", "shift", "step")


def find_disturbances(
    y: np.ndarray, x: Sequence[np.ndarray], is_holiday: np.ndarray, step: int
) -> dict[str, np.ndarray]:
    """Each period's ``spike``, its ``shift`` and its ``step`` from the latest level.

    The search runs on what the regressors ``x`` leave, so that their effects are not taken for
    spikes. For the same reason it spares the holidays and whatever comes again a year later, and it
    compares a day only with others of its weekday. Whether a stretch is quiet is read from its
    unflagged periods. Adding an amount to all periods with some flag thus changes that flag's
    effect and nothing else.
    """
    year = WEEKS_PER_YEAR * WEEK // step
    stride = WEEK if step == DAY else 1
    alike = stride * np.arange(-SPIKE_WIDTH, SPIKE_WIDTH + 1)
    rest, unflagged = y, ~np.isnan(y)
    for effect, regressor in zip(_fit_ols(y, x), x):
        rest, unflagged = rest - effect * regressor, unflagged & (regressor != 1)
    busy, seen = (
        sum(_shifted(flags, alike, 0)) for flags in (unflagged & (y != 0), unflagged)
    )
    cleaned = _hampel_filter(
        rest, alike, exempt=is_holiday | (busy <= SPIKE_BUSY_SHARE * seen)
    )
    cleaned = np.where(
        _recurs_seasonally(np.nan_to_num(rest - cleaned), year, slack=1), rest, cleaned
    )
    jumps = _detect_level_shifts(cleaned, year)
    so_far = jumps.cumsum(axis=0)
    rebased = cleaned + (so_far[-1] - so_far) / SHIFT_WIDTH
    return {
        "spike": rest - cleaned,
        "shift": jumps / SHIFT_WIDTH,
        "step": cleaned - rebased,
    }


def _shifted(
    values: np.ndarray, offsets: Sequence[int], beyond: float
) -> list[np.ndarray]:
    """For each offset the values that many periods later, with ``beyond`` past either end."""
    reach = max(map(abs, offsets))
    padded = np.pad(values, [(reach, reach), (0, 0)], constant_values=beyond)
    return [padded[reach + offset :][: len(values)] for offset in offsets]


def _fit_ols(y: np.ndarray, x: Sequence[np.ndarray]) -> np.ndarray:
    """Least squares, with 0 for a regressor that is constant or determined by earlier ones."""
    periods = np.nan_to_num(np.stack([*x, y], axis=1))
    counts = np.maximum((~np.isnan(y)).cumsum(axis=0), 1.0)
    # Running means leave a constant exactly no variance.
    mean = np.zeros(periods.shape[1:])
    products = np.zeros((len(x) + 1, *periods.shape[1:]))
    for values, count in zip(periods, counts):
        change = values - mean
        mean += change / count
        products += change[:, None] * (values - mean)
    i, j = np.indices((len(x), len(x) + 1))
    cells = covariances = products[np.minimum(i, j), np.maximum(i, j)] / counts[-1]
    for at in range(len(x)):
        telling = cells[at, at] > COLLINEARITY_TOLERANCE * covariances[at, at]
        ratios = np.divide(
            cells[at], cells[at, at], out=np.zeros_like(mean), where=telling
        )
        cells = cells - cells[:, at, None] * ratios
        cells[at] = ratios
    return cells[:, -1]


def _hampel_filter(
    values: np.ndarray, alike: np.ndarray, exempt: np.ndarray
) -> np.ndarray:
    """The Hampel filter over the periods at the offsets ``alike``."""
    nearby = np.stack(_shifted(values, alike, np.nan), axis=-1)
    size = sum(_shifted(~np.isnan(values), alike, 0))
    starts = np.arange(0, nearby.size, len(alike)).reshape(values.shape)

    def middle(windows: np.ndarray) -> np.ndarray:
        windows.sort()
        return (
            windows.take(starts + (size - 1) // 2) + windows.take(starts + size // 2)
        ) / 2

    median = middle(nearby)
    nearby -= median[..., None]
    usual = middle(np.abs(nearby, out=nearby))
    distance = np.divide(
        np.abs(values - median), usual, out=np.zeros_like(usual), where=usual > 0
    )
    is_far = distance > round(SPIKE_SIGMAS * SIGMA_PER_MAD, 12)
    return np.where(is_far & ~exempt, median, values)


def _recurs_seasonally(size: np.ndarray, season: int, slack: int) -> np.ndarray:
    """Whether a non-zero ``size`` comes with the same sign about a season before or after."""
    before, after = (
        sum(_shifted(size, range(offset - slack, offset + slack + 1), 0))
        for offset in (-season, season)
    )
    return (size * before > 0) | (size * after > 0)


def _detect_level_shifts(values: np.ndarray, season: int) -> np.ndarray:
    """At each shift the sum of the stretch from it on, minus that of the one before; else 0."""

    def behind(measure: np.ndarray) -> np.ndarray:
        return _shifted(measure, [-SHIFT_WIDTH], np.nan)[0]

    ahead = _shifted(values, range(SHIFT_WIDTH), np.nan)
    total = sum(ahead)
    mean = values + sum(later - values for later in ahead) / SHIFT_WIDTH
    variance = sum((later - mean) ** 2 for later in ahead) / SHIFT_WIDTH
    jump = total - behind(total)
    noise = np.sqrt((variance + behind(variance)) / 2)
    jump = np.where(np.abs(jump) > SHIFT_SIGMAS * SHIFT_WIDTH * noise, jump, 0.0)
    size = np.abs(jump)
    earlier, onward = (
        reduce(np.maximum, _shifted(size, offsets, 0))
        for offsets in (range(1 - SHIFT_WIDTH, 0), range(SHIFT_WIDTH))
    )
    is_shift = (
        (size > earlier)
        & (size == onward)
        & ~_recurs_seasonally(jump, season, SEASON_SLACK)
    )
    return np.where(is_shift, jump, 0.0)
