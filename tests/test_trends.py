from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import compute_rate_series
from tests.support import collect_sorted_rows, create_series_df, write_inputs
from tipsight.models.curves import fit_exponential, fit_power
from tipsight.operators.trends import (
    CURVES,
    NONLINEAR_FITTERS,
    evaluate_curve,
    fit_trends,
)
from tipsight.queries import trends

FORMULAS = {
    "linear": lambda x, a, b: a + b * x,
    "sqrt": lambda x, a, b: a + b * np.sqrt(x),
    "log": lambda x, a, b: a + b * np.log(x + 1),
    "quadratic": lambda x, a, b, c: a + b * x + c * x**2,
    "cubic": lambda x, a, b, c, d: a + b * x + c * x**2 + d * x**3,
    "exponential": lambda x, a, b: a * np.exp(b * x),
    "power": lambda x, a, b: a * (x + 1.0) ** b,
    "sigmoid": lambda x, a, b, c: a / (1 + np.exp(b * (x + 1 + c))),
    "sinus": lambda x, a, b, c, d: a + b * np.sin(c * x + d),
}
TRUE_PARAMS = {
    "linear": [40, 0.5],
    "sqrt": [40, 2],
    "log": [40, -3],
    "quadratic": [40, 1, -0.02],
    "cubic": [40, 1, -0.05, 0.001],
    "exponential": [30, 0.02],
    "power": [60, -0.2],
    "sigmoid": [70, -0.3, -15],
    "sinus": [50, 8, 0.7, 1.0],
}


def compute_curve_rmse(curve, params, y):
    return np.sqrt(np.mean((y - FORMULAS[curve](np.arange(len(y)), *params)) ** 2))


def compute_best_growth_rmse(t, y):
    basis = np.exp(np.outer(np.linspace(-6, 6, 24_001), t / t.max()))
    fitted = basis * (basis @ y / (basis**2).sum(axis=1))[:, None]
    return np.sqrt(((y - fitted) ** 2).mean(axis=1).min())


def test_fit_trends_recovers_true_parameters(spark):
    x = np.arange(40)
    series_df = create_series_df(
        spark, {curve: FORMULAS[curve](x, *TRUE_PARAMS[curve]) for curve in CURVES}
    )
    fits_df = fit_trends(series_df, CURVES, ["name"]).where("name = trend_type")
    prediction_cols = (
        evaluate_curve(curve, fits_df.params, F.lit(7)).alias(curve) for curve in CURVES
    )
    fits = fits_df.select("*", *prediction_cols).collect()
    assert len(fits) == len(CURVES)
    for fit in fits:
        assert fit.params == pytest.approx(TRUE_PARAMS[fit.name], rel=1e-7), fit.name
        assert (fit.converged, fit.r_squared) == (True, pytest.approx(1))
        assert fit[fit.name] == pytest.approx(
            FORMULAS[fit.name](7, *TRUE_PARAMS[fit.name])
        )


def test_fit_trends_handles_degenerate_series(spark):
    series = {
        "flat": [100 / 3] * 8,
        "zero": [0] * 8,
        "late spike": [0] * 7 + [50],
        "early spike": [50] + [0] * 7,
        "two points": [1, 3],
        "one point": [1],
    }
    fits_df = fit_trends(create_series_df(spark, series), CURVES, ["name"]).cache()
    constant_fits = fits_df.where("name IN ('flat', 'zero')").collect()
    assert len(constant_fits) == 2 * len(CURVES)
    assert all(
        fit.converged and fit.r_squared == 0 and fit.rmse < 1e-6
        for fit in constant_fits
    )
    spike_fits_df = fits_df.where(
        "name LIKE '%spike' AND trend_type IN ('exponential', 'power')"
    )
    assert (
        collect_sorted_rows(spike_fits_df, "converged", "r_squared")
        == [(False, pytest.approx(1))] * 4
    )
    short_fits_df = fits_df.where("name LIKE '%point%'").select(
        "name", F.size("params")
    )
    assert collect_sorted_rows(short_fits_df) == [("two points", 2)] * 5


@pytest.mark.parametrize("length, place", [(20, 10), (12, 2), (6, 1)])
def test_growth_curves_converge_despite_poor_fit(length, place):
    x = np.arange(length)
    y = 30.0 * (x == place)
    for fit, exponent in [(fit_exponential(y), x), (fit_power(y), np.log1p(x))]:
        assert fit.converged
        assert (
            np.sqrt(fit.squared_error / length)
            <= compute_best_growth_rmse(exponent, y) + 1e-9
        )


def test_non_converged_growth_curve_has_null_parameters(spark, tmp_path):
    week_by_order = {order_id: order_id // 10 for order_id in range(60)}
    folder = write_inputs(
        tmp_path,
        orders=[
            (n, 1, datetime(2024, 1, 1) + timedelta(7 * week))
            for n, week in week_by_order.items()
        ],
        lines=[(n, 1, 1, "milk", 1, "dairy", 1, "chilled") for n in week_by_order],
        tips=[(n, week == 5) for n, week in week_by_order.items()],
    )
    assert collect_sorted_rows(trends.aisle_trend_growth(spark, folder)) == [
        (1, curve, 6, False, None, None, None, None)
        for curve in ("exponential", "power")
    ]


def test_non_finite_series_has_null_parameters(spark):
    series_df = create_series_df(
        spark, {"broken": [1, 2, np.inf, 4], "sound": [1, 2, 3, 4]}
    )
    fits_df = fit_trends(series_df, list(NONLINEAR_FITTERS), ["name"])
    assert set(collect_sorted_rows(fits_df.select("name", F.isnull("params")))) == {
        ("broken", 1),
        ("sound", 0),
    }


def test_fit_trends_rejects_unknown_curve(spark):
    with pytest.raises(ValueError, match="spline"):
        fit_trends(create_series_df(spark, {"any": [1, 2]}), ["linear", "spline"])


def test_polynomial_fits_match_numpy(spark, folder):
    series = compute_rate_series(folder, "aisle_id", "day", 1)
    fits = trends.aisle_trend_polynomial(spark, folder).collect()
    assert len(fits) == sum((len(y) >= 3) + (len(y) >= 4) for y in series.values())
    for fit in fits:
        y, params = series[fit.aisle_id], [
            p for p in (fit.a, fit.b, fit.c, fit.d) if p is not None
        ]
        x = np.arange(fit.n_points)
        expected = np.polynomial.Polynomial.fit(x, y, len(params) - 1)(x)
        np.testing.assert_allclose(
            FORMULAS[fit.trend_type](x, *params), expected, 0, 1e-9
        )
        assert fit.r_squared == pytest.approx(expected.var() / y.var(), abs=1e-10)


def test_growth_fits_are_no_worse_than_grid_search(spark, folder):
    series = compute_rate_series(folder, "aisle_id", "week", 10)
    fits = trends.aisle_trend_growth(spark, folder).collect()
    assert len(fits) == 2 * sum(len(y) >= 6 for y in series.values())
    for fit in fits:
        y, x = series[fit.aisle_id], np.arange(fit.n_points)
        assert fit.rmse == pytest.approx(
            compute_curve_rmse(fit.trend_type, (fit.a, fit.b), y)
        )
        exponent = np.log1p(x) if fit.trend_type == "power" else x
        assert fit.rmse <= compute_best_growth_rmse(exponent, y) + 1e-9


def test_sigmoid_and_sine_fits_are_no_worse_than_baselines(spark, folder):
    series = compute_rate_series(folder, "aisle_id", "week", 10)
    fits = trends.aisle_trend_sigmoid_sine(spark, folder).collect()
    assert len(fits) == 2 * sum(len(y) >= 6 for y in series.values())
    for fit in fits:
        y, x = series[fit.aisle_id], np.arange(fit.n_points)
        if fit.trend_type == "sigmoid":
            params = (fit.a, fit.b, fit.c)
            baseline_rmse = compute_best_growth_rmse(x, y)
        else:
            angles = (2 * np.pi * cycles * x / len(y) for cycles in range(1, len(y)))
            design_matrices = (
                np.column_stack([x**0, np.sin(angle), np.cos(angle)])
                for angle in angles
            )
            params = fit.a, fit.b, fit.c, fit.d
            baseline_rmse = min(
                np.std(y - matrix @ np.linalg.lstsq(matrix, y, 1e-9)[0])
                for matrix in design_matrices
            )
        assert fit.rmse == pytest.approx(compute_curve_rmse(fit.trend_type, params, y))
        assert fit.rmse <= baseline_rmse + 1e-4


def test_curves_are_ranked_by_r_squared(spark, folder):
    series = compute_rate_series(folder, "department_id", "week", 10)
    fits_pdf = (
        trends.trend_curve_comparison(spark, folder).toPandas().sort_values("fit_rank")
    )
    assert set(fits_pdf.department_id) == {
        key for key, y in series.items() if len(y) >= 6
    }
    for department_id, ranked_pdf in fits_pdf.groupby("department_id"):
        y = series[department_id]
        rmses = np.array(
            [
                compute_curve_rmse(*fit, y)
                for fit in zip(ranked_pdf.trend_type, ranked_pdf.params)
            ]
        )
        np.testing.assert_allclose(
            ranked_pdf.r_squared, 1 - rmses**2 / y.var(), atol=1e-8
        )
        assert list(ranked_pdf.fit_rank) == list(range(1, 10))
        assert (
            ranked_pdf.r_squared.is_monotonic_decreasing
            and ranked_pdf.r_squared.min() > -1e-9
        )
