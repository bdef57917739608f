"""Nonlinear least-squares fits of trend curves to values at x = 0, 1, ...

These fits have no closed form, but each curve is linear in its remaining parameters once the shape
parameters are fixed. Only the shape parameters are optimized, starting from the best of several
initial guesses (variable projection; Golub and Pereyra, 1973).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from tipsight.models.least_squares import minimise, squared_error

# Upper bound on exponents to avoid float64 overflow.
_MAX_EXPONENT = 680.0


class CurveFit(NamedTuple):
    """Best-fit parameters in formula order, their squared error, and whether the fit converged."""

    params: list[float]
    squared_error: float
    converged: bool


def fit_exponential(y: np.ndarray) -> CurveFit:
    """Fit y = a * exp(b * x)."""
    return _fit_growth(np.arange(len(y), dtype=float), y)


def fit_power(y: np.ndarray) -> CurveFit:
    """Fit y = a * (x + 1) ** b."""
    return _fit_growth(np.log1p(np.arange(len(y))), y)


def fit_sigmoid(y: np.ndarray) -> CurveFit:
    """Fit y = a / (1 + exp(b * (x + 1 + c)))."""
    half_span = (len(y) - 1) / 2
    scaled_x = np.linspace(-1, 1, len(y))

    def build_design_matrix(shape_params: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(shape_params[0] * scaled_x + shape_params[1]))[:, None]

    slopes = [
        sign * slope for slope in np.geomspace(0.03, 4 * len(y), 9) for sign in (1, -1)
    ]
    all_midpoints = (scaled_x[1:] + scaled_x[:-1]) / 2
    midpoints = all_midpoints[np.unique(np.linspace(0, len(y) - 2, 12).astype(int))]
    initial_guesses = [
        (slope, -slope * midpoint) for slope in slopes for midpoint in midpoints
    ]
    # A sigmoid's tail is approximately exponential, so also try the best exponential fit as a guess.
    growth_rate = _optimize_growth_params(scaled_x + 1, y)[0]
    initial_guesses.append((-growth_rate, abs(growth_rate) + 12))

    bound = _MAX_EXPONENT / 2
    (slope, offset), (a,), converged = _fit_separable_least_squares(
        build_design_matrix, y, initial_guesses, -bound, bound
    )
    b = (slope or 1e-12) / half_span
    c = offset / b - half_span - 1
    fitted = a / (1 + np.exp(b * (np.arange(len(y)) + 1 + c)))
    return CurveFit([a, b, c], squared_error(y - fitted), converged)


def fit_sinusoid(y: np.ndarray) -> CurveFit:
    """Fit y = a + b * sin(c * x + d)."""
    x = np.arange(len(y))

    def build_design_matrix(shape_params: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(y)), np.sin(shape_params[0] * x), np.cos(shape_params[0] * x)]
        )

    def find_top_frequencies(count: int, oversampling: int) -> np.ndarray:
        fft_size = oversampling * len(y)
        magnitudes = np.abs(np.fft.rfft(y - y.mean(), fft_size))
        return 2 * np.pi / fft_size * np.argsort(magnitudes)[-count:]

    # The amplitude diverges as the frequency approaches 0 or pi.
    margin = 1e-3 / len(y)
    low_frequencies = np.pi / len(y) * np.arange(4)
    frequencies = np.concatenate(
        [
            find_top_frequencies(2, 1),
            find_top_frequencies(24, 8),
            low_frequencies,
            [np.pi],
        ]
    )
    (c,), (a, sin_coef, cos_coef), converged = _fit_separable_least_squares(
        build_design_matrix, y, frequencies[:, None], margin, np.pi - margin
    )
    b = np.hypot(sin_coef, cos_coef)
    d = np.arctan2(cos_coef, sin_coef)
    return CurveFit(
        [a, b, c, d], squared_error(y - a - b * np.sin(c * x + d)), converged
    )


def _fit_growth(t: np.ndarray, y: np.ndarray) -> CurveFit:
    b, a, converged = _optimize_growth_params(t, y)
    error = squared_error(y - a * np.exp(b * t))
    # As b tends to +inf or -inf, the curve degenerates to a spike at the last or first point.
    spike_error = min(squared_error(y[1:]), squared_error(y[:-1]))
    has_minimum = error < spike_error * (1 - 1e-12) or not y.any()
    return CurveFit([a, b], error, converged and has_minimum)


def _optimize_growth_params(t: np.ndarray, y: np.ndarray) -> tuple[float, float, bool]:
    """Fit y = a * exp(b * t) for t starting at 0, and return (b, a, converged)."""
    t_max = t[-1]

    def build_design_matrix(shape_params: np.ndarray) -> np.ndarray:
        return np.exp(shape_params[0] * t / t_max)[:, None]

    steps = np.linspace(0, np.arcsinh(_MAX_EXPONENT), 40)
    initial_guesses = [(sign * np.sinh(step),) for step in steps for sign in (1, -1)]
    (rate,), (scale,), converged = _fit_separable_least_squares(
        build_design_matrix, y, initial_guesses, -np.inf, _MAX_EXPONENT
    )
    return rate / t_max, scale, converged


def _fit_separable_least_squares(
    build_design_matrix: Callable[[np.ndarray], np.ndarray],
    y: np.ndarray,
    initial_guesses: Iterable[Iterable[float]],
    lower: float,
    upper: float,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the best shape parameters, their linear coefficients, and whether the fit converged."""

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        design_matrix = build_design_matrix(params)
        return y - design_matrix @ np.linalg.lstsq(design_matrix, y)[0]

    best_guess = min(
        np.clip(initial_guesses, lower, upper),
        key=lambda params: squared_error(compute_residuals(params)),
    )
    shape_params, converged = minimise(compute_residuals, best_guess, lower, upper)
    return (
        shape_params,
        np.linalg.lstsq(build_design_matrix(shape_params), y)[0],
        converged,
    )
