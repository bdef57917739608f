"""Simple, unoptimised reference implementations used to verify numerical results in tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import run_sql
from tipsight.queries.sql_parts import ORDERS_WITH_TIPS_CTES, members


def load_sorted_orders(data_dir: str, table: str = "tipped") -> pd.DataFrame:
    """Load the `tipped`, `labelled` or `rated` orders, sorted by user and order date."""
    sql = f"WITH {ORDERS_WITH_TIPS_CTES} FROM {table} ORDER BY user_id, order_date NULLS LAST, order_id"
    return run_sql(data_dir, sql).to_pandas()


def compute_rate_series(
    data_dir: str, category: str, time_unit: str, min_orders: int
) -> dict[int, np.ndarray]:
    """Return each category's tip rates, in percent, for periods with at least `min_orders` orders."""
    sql = f"""
        WITH {ORDERS_WITH_TIPS_CTES}, {members(category)}
        SELECT {category}, date_trunc('{time_unit}', order_date) AS ts, 100 * sum(tip) / count(*) AS y
        FROM members GROUP BY ALL HAVING count(*) >= {min_orders} ORDER BY ts"""
    rates = run_sql(data_dir, sql).to_pandas()
    return {key: group.y.to_numpy() for key, group in rates.groupby(category)}


def build_tip_lags(orders: pd.DataFrame, num_lags: int) -> pd.DataFrame:
    tips_by_user = orders.groupby("user_id").tip
    return pd.DataFrame(
        {lag: tips_by_user.shift(lag) for lag in range(1, num_lags + 1)}
    )


def correlations(tips: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ACF and PACF, both starting at lag 1, and the suggested autoregressive order."""
    n, centred = len(tips), tips - tips.mean()
    lags = np.arange(min(30, n // 2) + 1)
    lag_sums = np.array([centred[lag:] @ centred[: n - lag] for lag in lags])
    autocovariance = lag_sums / (n - lags)
    ar_coefs, pacf = np.empty(0), []
    for lag in lags[1:]:
        residual = autocovariance[lag] - ar_coefs @ autocovariance[lag - 1 : 0 : -1]
        reflection_coef = residual / (
            autocovariance[0] - ar_coefs @ autocovariance[1:lag]
        )
        ar_coefs = np.append(
            ar_coefs - reflection_coef * ar_coefs[::-1], reflection_coef
        )
        pacf.append(reflection_coef)
    significant_lags = lags[1:][np.abs(pacf) > 1.96 / np.sqrt(n)]
    return (
        lag_sums[1:] / lag_sums[0],
        np.array(pacf),
        int(max(significant_lags, default=1)),
    )


def predict_probabilities(features, coefficients: np.ndarray) -> np.ndarray:
    log_odds = coefficients[0] + (np.asarray(features, float) * coefficients[1:]).sum(
        axis=1
    )
    return 1 / (1 + np.exp(-log_odds))


def fit_logistic_regression(
    features, labels, penalise_intercept: bool = True
) -> np.ndarray:
    """Fit an L2-regularised model on unaggregated rows, using a fixed Hessian bound until convergence."""
    design = np.column_stack([np.ones(len(features)), np.asarray(features, float)])
    penalty = np.eye(design.shape[1])
    penalty[0, 0] = penalise_intercept
    inverse_hessian_bound = np.linalg.inv(design.T @ design / 4 + penalty)
    coefficients = np.zeros(design.shape[1])
    for _ in range(5000):
        residuals = predict_probabilities(features, coefficients) - np.asarray(
            labels, float
        )
        step = inverse_hessian_bound @ (design.T @ residuals + penalty @ coefficients)
        coefficients -= step
        if np.abs(step).max() < 1e-13:
            return coefficients
    raise AssertionError("The descent did not settle")


def compute_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (ranks[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def run_sarima(
    values, coefficients, seasonal_period: int, horizon: int = 0
) -> tuple[float, list[float]]:
    """Run the SARIMA recursion step by step and return the one-step-ahead RMSE and the forecasts."""
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    y, s = list(values), seasonal_period
    w, e = [0.0] * (s + 1), [0.0] * (s + 1)
    for t in range(s + 1, len(values) + horizon):
        predicted_diff = (
            ar * w[t - 1] + seasonal_ar * w[t - s] - ar * seasonal_ar * w[t - s - 1]
        )
        predicted_diff += (
            ma * e[t - 1] + seasonal_ma * e[t - s] + ma * seasonal_ma * e[t - s - 1]
        )
        level = y[t - 1] + y[t - s] - y[t - s - 1]
        if t >= len(values):
            y.append(level + predicted_diff)
        w.append(y[t] - level)
        e.append(w[t] - predicted_diff if t < len(values) else 0.0)
    return float(np.sqrt(np.mean(np.square(e[s + 1 : len(values)])))), y[len(values) :]


def assert_local_optimum(
    values, coefficients, seasonal_period: int, limit: float = np.inf
) -> None:
    """Assert that perturbing any one coefficient by 0.05 within `limit` does not lower the one-step RMSE."""
    assert np.abs(coefficients).max() <= limit
    fitted_rmse = run_sarima(values, coefficients, seasonal_period)[0]
    for delta in 0.05 * np.vstack([np.eye(4), -np.eye(4)]):
        if np.abs(coefficients + delta).max() <= limit:
            assert run_sarima(values, coefficients + delta, seasonal_period)[
                0
            ] >= fitted_rmse * (1 - 1e-9)
