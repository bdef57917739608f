"""Seasonal ARIMA (1,1,1)(1,1,1,s) without a constant, for a single series.

With B the backshift operator and w = (1 - B)(1 - B^s) y, the model is

    (1 - ar B)(1 - seasonal_ar B^s) w = (1 + ma B)(1 + seasonal_ma B^s) e.

Coefficients are ordered ar, ma, seasonal_ar, seasonal_ma. They minimise the conditional sum of
squares (Box and Jenkins, 1970), with all presample values set to zero.
"""

from __future__ import annotations

import numpy as np

from tipsight.models.least_squares import minimise, squared_error

# Differencing a noisy rate produces strongly negative MA terms, hence the second initial guess.
_STARTS = ((0.0, 0.0, 0.0, 0.0), (0.0, -0.8, 0.0, -0.8))
_PROBE_STEP = 0.05
_MAX_RESTARTS = 20


def compute_one_step_errors(
    values: np.ndarray, coefficients: np.ndarray, season: int
) -> np.ndarray:
    """Return the one-step-ahead prediction errors, starting at index `season + 1`."""
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    ar_residuals = _apply_lag_filter(
        _apply_lag_filter(_difference(values, season), -ar, 1), -seasonal_ar, season
    )
    return _invert_lag_filter(
        _invert_lag_filter(ar_residuals, ma, 1), seasonal_ma, season
    )


def fit(values: np.ndarray, season: int, bounded: bool) -> np.ndarray:
    """Estimate the coefficients, constraining each to [-1, 1] if `bounded`."""
    bound = 1.0 if bounded else np.inf

    def compute_errors(coefficients: np.ndarray) -> np.ndarray:
        return compute_one_step_errors(values, coefficients, season)

    def compute_loss(coefficients: np.ndarray) -> float:
        return squared_error(compute_errors(coefficients))

    # Search within the bounds first, where models do not diverge. The unbounded search only leaves
    # this region if the optimum lies on a bound.
    best = min(
        (minimise(compute_errors, initial, -1.0, 1.0)[0] for initial in _STARTS),
        key=compute_loss,
    )
    if not bounded:
        best = minimise(compute_errors, best)[0]
    # Short series have narrow local minima, so restart from a neighbour if it has a lower loss.
    for _ in range(_MAX_RESTARTS):
        neighbour = find_better_neighbour(values, best, season, bounded)
        if neighbour is None:
            break
        best = minimise(compute_errors, neighbour, -bound, bound)[0]
    return best


def find_better_neighbour(
    values: np.ndarray, coefficients: np.ndarray, season: int, bounded: bool
) -> np.ndarray | None:
    """Return coefficients one probe step away with a lower loss, or None if there are none.

    The result of `fit` only has a better neighbour if `_MAX_RESTARTS` was reached.
    """
    bound = 1.0 if bounded else np.inf

    def compute_loss(candidate: np.ndarray) -> float:
        return squared_error(compute_one_step_errors(values, candidate, season))

    deltas = _PROBE_STEP * np.vstack([np.eye(4), -np.eye(4)])
    neighbour = min(np.clip(coefficients + deltas, -bound, bound), key=compute_loss)
    return neighbour if compute_loss(neighbour) < compute_loss(coefficients) else None


def forecast(
    values: np.ndarray, coefficients: np.ndarray, season: int, steps: int
) -> np.ndarray:
    """Forecast the next `steps` values, assuming all future errors are zero."""
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    errors = np.pad(
        compute_one_step_errors(values, coefficients, season), (season + 1, steps)
    )
    differenced = np.pad(_difference(values, season), (season + 1, steps))
    series = np.pad(values, (0, steps))
    lags = np.array([1, season, season + 1])
    for t in range(len(values), len(series)):
        differenced[t] = differenced[t - lags] @ (ar, seasonal_ar, -ar * seasonal_ar)
        differenced[t] += errors[t - lags] @ (ma, seasonal_ma, ma * seasonal_ma)
        series[t] = (
            series[t - season]
            + (series[t - 1] - series[t - season - 1])
            + differenced[t]
        )
    return series[len(values) :]


def _difference(values: np.ndarray, season: int) -> np.ndarray:
    return np.diff(values[season:] - values[:-season])


def _apply_lag_filter(series: np.ndarray, weight: float, lag: int) -> np.ndarray:
    """Apply (1 + weight B^lag)."""
    result = series.copy()
    result[lag:] += weight * series[:-lag]
    return result


def _invert_lag_filter(series: np.ndarray, weight: float, lag: int) -> np.ndarray:
    """Invert (1 + weight B^lag) in O(log n) vectorised steps.

    This uses 1 / (1 - z) = (1 + z)(1 + z^2)(1 + z^4)..., with z = -weight B^lag.
    """
    weight = -weight
    while lag < len(series):
        series = _apply_lag_filter(series, weight, lag)
        weight, lag = weight * weight, 2 * lag
    return series
