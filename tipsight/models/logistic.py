"""L2-regularised logistic regression: minimises summed log loss plus half the squared coefficients.

MLlib cannot penalise the intercept or fit one model per group. This Newton solver does both, and
with a few dozen features it needs about six passes over the data where L-BFGS needs a hundred.

Training DataFrames contain the features, the label `tip` and a `weight` (the row's order count).
Each of these weighted rows is called a cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.errors import CheckFailed
from tipsight.operators.per_series import apply_per_series

_BITS_PER_WORD = 63
_MAX_PASSES = 100
# Convergence is quadratic, so after a step this small the remaining error is about 1e-12.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    def log_odds(self) -> Column:
        terms = (f"{weight!r}D * `{name}`" for name, weight in self.weights.items())
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return logistic(self.log_odds())


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def aggregate_training_cells(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders by features and label into weighted rows, which yield the same fit."""
    return df.groupBy(*keys, *features, "tip").agg(F.count("*").alias("weight"))


def aggregate_indicator_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like `aggregate_training_cells` for 0/1 features, bit-packed to reduce shuffle size."""
    pack_exprs, unpack_exprs = [], []
    for start in range(0, len(features), _BITS_PER_WORD):
        bits = list(enumerate(features[start : start + _BITS_PER_WORD]))
        terms = " + ".join(f"shiftleft(bigint(`{name}`), {bit})" for bit, name in bits)
        pack_exprs.append(F.expr(terms).alias(f"bits_{start}"))
        unpack_exprs += (
            f"int(bit_get(bits_{start}, {bit})) AS `{name}`" for bit, name in bits
        )
    aggregated = df.groupBy(*pack_exprs, "tip").agg(F.count("*").alias("weight"))
    return aggregated.selectExpr(*unpack_exprs, "tip", "weight")


def fit(cells: DataFrame, features: Sequence[str]) -> LogisticModel:
    """Fit a model to a materialised table of any size, in one distributed pass per Newton step."""
    cells = cells.select(*features, "tip", "weight")

    def evaluate_objective(coefficients: np.ndarray) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            sums = sum(
                _compute_loss_and_derivatives(
                    *_to_training_arrays(batch, features), coefficients
                )
                for batch in batches
            )
            yield pd.DataFrame(enumerate(np.atleast_1d(sums)), columns=["slot", "part"])

        partial_sums = cells.mapInPandas(aggregate_partition, "slot int, part double")
        return np.array(
            [
                total
                for _, total in sorted(
                    partial_sums.groupBy("slot").sum("part").collect()
                )
            ]
        )

    intercept, *weights = _solve_newton(
        evaluate_objective, penalties=np.ones(len(features) + 1)
    ).tolist()
    return LogisticModel(intercept, dict(zip(features, weights)))


def fit_per_group(
    cells: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    penalise_intercept: bool = True,
) -> DataFrame:
    """Fit one model per small group and add its `coefficients` and `score` to every row.

    The intercept is the first coefficient. Rows with weight 0 are scored but do not affect the
    fit. Both columns are null for groups whose training rows do not contain both classes.
    """
    penalties = np.array([float(penalise_intercept), *[1.0] * len(features)])

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        if group.tip[group.weight > 0].nunique() < 2:
            return group.assign(coefficients=None, score=np.nan)
        design, labels, weights = _to_training_arrays(group, features)
        coefficients = _solve_newton(
            partial(_compute_loss_and_derivatives, design, labels, weights), penalties
        )
        # Sum row by row so that identical features produce bit-identical scores.
        scores = _sigmoid((design * coefficients).sum(axis=1))
        return group.assign(coefficients=[coefficients] * len(group), score=scores)

    passthrough_schema = {
        name: dtype for name, dtype in cells.dtypes if name not in keys
    }
    model_schema = {"coefficients": "array<double>", "score": "double"}
    return apply_per_series(
        cells, keys, fit_group, {**passthrough_schema, **model_schema}
    )


def _to_training_arrays(
    cells: pd.DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    design = np.column_stack(
        [np.ones(len(cells)), cells[list(features)].to_numpy(float)]
    )
    return design, cells.tip.to_numpy(float), cells.weight.to_numpy(float)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_loss_and_derivatives(
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Return the log loss, gradient and Hessian as one vector that can be summed across batches."""
    log_odds = design @ coefficients
    probabilities = _sigmoid(log_odds)
    loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
    gradient = design.T @ (weights * (probabilities - labels))
    hessian = (design.T * (weights * probabilities * (1 - probabilities))) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _solve_newton(
    objective_fn: Callable[[np.ndarray], np.ndarray], penalties: np.ndarray
) -> np.ndarray:
    n_params = len(penalties)
    coefficients = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        trial = coefficients + step
        (loss,), gradient, hessian = np.split(objective_fn(trial), [1, 1 + n_params])
        loss += penalties @ trial**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefficients, best_loss = trial, loss
        penalised_hessian = hessian.reshape(n_params, n_params) + np.diag(penalties)
        step = -np.linalg.solve(penalised_hessian, gradient + penalties * coefficients)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients + step
    raise CheckFailed(f"The logistic fit did not settle in {_MAX_PASSES} passes")
