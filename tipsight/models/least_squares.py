"""Levenberg-Marquardt solver (Marquardt, 1963) for fitting a few parameters to one series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_EVALUATIONS = 10_000

_DIFFERENCE_STEP = 1e-6
_RELATIVE_TOLERANCE = 1e-13
_MAX_DAMPING = 1e12

ResidualFunction = Callable[[np.ndarray], np.ndarray]


def squared_error(errors: np.ndarray) -> float:
    """Return the sum of squared errors, or infinity on overflow so that it ranks worst."""
    total = float(errors @ errors)
    return total if np.isfinite(total) else np.inf


def minimise(
    residual_fn: ResidualFunction,
    initial_params: np.ndarray,
    lower: float = -np.inf,
    upper: float = np.inf,
) -> tuple[np.ndarray, bool]:
    """Find a local minimum of the sum of squared residuals within the bounds.

    Returns the parameters and whether the solver converged within `MAX_EVALUATIONS`.
    """
    params = np.clip(np.asarray(initial_params, dtype=float), lower, upper)
    errors = residual_fn(params)
    damping = 1e-3
    evaluations = 1
    deltas = _DIFFERENCE_STEP * np.eye(len(params))
    while evaluations < MAX_EVALUATIONS:
        jacobian_t = np.array(
            [
                residual_fn(params + delta) - residual_fn(params - delta)
                for delta in deltas
            ]
        )
        jacobian_t /= 2 * _DIFFERENCE_STEP
        evaluations += 2 * len(params)
        neg_gradient = -jacobian_t @ errors
        # Hold a parameter fixed for this step if it is at a bound and descent would cross it.
        jacobian_t[
            ((params <= lower) & (neg_gradient < 0))
            | ((params >= upper) & (neg_gradient > 0))
        ] = 0
        approx_hessian = jacobian_t @ jacobian_t.T
        loss = squared_error(errors)
        if not np.isfinite(approx_hessian).all():
            return params, False
        while True:
            damped_hessian = approx_hessian + damping * np.diag(np.diag(approx_hessian))
            trial = np.clip(
                params - np.linalg.lstsq(damped_hessian, jacobian_t @ errors)[0],
                lower,
                upper,
            )
            trial_errors = residual_fn(trial)
            evaluations += 1
            if squared_error(trial_errors) < loss:
                break
            damping *= 10
            if damping > _MAX_DAMPING:
                return params, True
        actual_reduction = loss - squared_error(trial_errors)
        predicted_reduction = loss - squared_error(
            errors + (trial - params) @ jacobian_t
        )
        # A reduction well below the prediction means the step overshot, so damp the next one more.
        damping = (
            damping * 3
            if actual_reduction < predicted_reduction / 2
            else max(damping / 5, 1e-12)
        )
        params, errors = trial, trial_errors
        if actual_reduction <= _RELATIVE_TOLERANCE * loss:
            return params, True
    return params, False
