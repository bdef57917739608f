"""Least-squares trend curves for many series at once.

x numbers a series' points from 0. The curves, with `params` in this order, are

    linear       a + b x                    exponential  a exp(b x)
    sqrt         a + b sqrt(x)              power        a (x + 1)^b
    log          a + b ln(x + 1)            sigmoid      a / (1 + exp(b (x + 1 + c)))
    quadratic    a + b x + c x^2            sinus        a + b sin(c x + d)
    cubic        a + b x + c x^2 + d x^3

Those on the left are plain aggregates. Those on the right need a search, one task per series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.functions.numeric import ratio_or_zero
from tipsight.models import curves as searches
from tipsight.operators.frames import alias_columns, explode_records, union_all
from tipsight.operators.per_series import apply_per_series
from tipsight.operators.series import (
    ordered_series_window,
    series_row_index,
    series_length,
    series_window,
)

# Curves that are a straight line once x is transformed.
LINEAR_TRANSFORMS: dict[str, Callable[[Column], Column]] = {
    "linear": lambda x: x,
    "sqrt": F.sqrt,
    "log": F.log1p,
}
POLYNOMIAL_DEGREES = {"quadratic": 2, "cubic": 3}
NONLINEAR_FITTERS = {
    "exponential": searches.fit_exponential,
    "power": searches.fit_power,
    "sigmoid": searches.fit_sigmoid,
    "sinus": searches.fit_sinusoid,
}
CURVES = (*LINEAR_TRANSFORMS, *POLYNOMIAL_DEGREES, *NONLINEAR_FITTERS)

_PARAMETER_COUNTS = {"exponential": 2, "power": 2, "sigmoid": 3, "sinus": 4}
_FIT_COLUMNS = {
    "trend_type": "string",
    "n_points": "bigint",
    "converged": "boolean",
    "params": "array<double>",
    "rmse": "double",
    "r_squared": "double",
}


def fit_trends(
    series: DataFrame,
    curves: Sequence[str],
    keys: Sequence[str] = (),
    value: str = "tip_percentage",
    min_points: int = 2,
) -> DataFrame:
    """Per series and `trend_type`: `n_points`, `converged`, `params`, `rmse` and `r_squared`.

    A curve is left out where the series has fewer points than `min_points` or than the curve has
    parameters. Unless a fit has `converged` it is only the best curve found, or has nulls if there
    was none; either way it stops no other. A flat series has an R² of 0.
    """
    _validate_curves(curves, CURVES)
    points = (
        series.dropna(subset=value)
        .select(
            *keys,
            series_row_index(keys).cast("double").alias("x"),
            F.col(value).alias("y"),
            series_length(keys).alias("n_points"),
        )
        .where(F.col("n_points") >= max(min_points, 2))
    )
    families = [
        (LINEAR_TRANSFORMS, _fit_linear_curves),
        (POLYNOMIAL_DEGREES, _fit_polynomials),
        (NONLINEAR_FITTERS, _fit_nonlinear_curves),
    ]
    fits = (
        fit(points, wanted, keys).select(*keys, *_FIT_COLUMNS)
        for family, fit in families
        if (wanted := [curve for curve in curves if curve in family])
    )
    return union_all(fits)


def with_fit_rank(fits: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `fit_rank`, from 1 for the curve that explains most of its series."""
    best_first = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("r_squared"), "trend_type"
    )
    return fits.withColumn("fit_rank", F.row_number().over(best_first))


def expand_parameter_columns(names: str) -> list[Column]:
    """`params` spread over columns named by the letters of `names`, null beyond its end."""
    return [F.get("params", place).alias(name) for place, name in enumerate(names)]


def evaluate_curve(curve: str, params: Column, x: Column) -> Column:
    """The value of a fitted curve at x."""
    _validate_curves([curve], CURVES)
    a, b, c, d = (F.get(params, place) for place in range(4))
    if curve in LINEAR_TRANSFORMS:
        return a + b * LINEAR_TRANSFORMS[curve](x)
    return {
        "quadratic": a + x * (b + x * c),
        "cubic": a + x * (b + x * (c + x * d)),
        "exponential": a * F.exp(b * x),
        "power": a * F.pow(x + 1, b),
        "sigmoid": a / (1 + F.exp(b * (x + 1 + c))),
        "sinus": a + b * F.sin(c * x + d),
    }[curve]


def with_trend_line(
    series: DataFrame,
    curve: str,
    y: Column,
    x: Column | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `a`, `b`, `r_squared` and `fitted` of one of the `LINES` to the rows where y is set.

    The other rows take no part and get nulls. Unless given, x numbers the rows that do take part.
    """
    _validate_curves([curve], list(LINEAR_TRANSFORMS))
    x = F.count(y).over(ordered_series_window(keys)) - 1 if x is None else x
    points = series.withColumns(
        {"y": y, "t": F.when(y.isNotNull(), LINEAR_TRANSFORMS[curve](x))}
    )
    fit = _linear_regression_columns(
        F.col("t"), lambda aggregate: aggregate.over(series_window(keys))
    )
    takes_part = F.col("y").isNotNull() & fit["b"].isNotNull()
    return (
        points.withColumns(
            {name: F.when(takes_part, column) for name, column in fit.items()}
        )
        .withColumn("fitted", F.col("a") + F.col("b") * F.col("t"))
        .drop("y", "t")
    )


def _validate_curves(curves: Sequence[str], known: Sequence[str]) -> None:
    unknown = [curve for curve in curves if curve not in known]
    if unknown or not curves:
        raise ValueError(f"Unknown curves {unknown}: choose from {', '.join(known)}")


def _linear_regression_columns(
    t: Column, over: Callable[[Column], Column] = lambda same: same
) -> dict[str, Column]:
    """The regression of y on t, as aggregates or, through `over`, as window functions."""
    is_flat = over(F.min("y")) == over(F.max("y"))
    return {
        "a": over(F.regr_intercept("y", t)),
        "b": over(F.regr_slope("y", t)),
        "r_squared": F.when(is_flat, 0.0).otherwise(over(F.regr_r2("y", t))),
    }


def _closed_form_fit_columns(
    curve: str, params: Sequence[Column], r_squared: Column
) -> dict[str, Column]:
    return {
        "trend_type": F.lit(curve),
        "converged": F.lit(True),
        "params": F.array(*params),
        "rmse": F.sqrt(F.col("variance") * F.greatest(1 - r_squared, F.lit(0.0))),
        "r_squared": r_squared,
    }


def _fit_linear_curves(
    points: DataFrame, curves: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    lines = {
        curve: F.struct(
            *alias_columns(
                _linear_regression_columns(LINEAR_TRANSFORMS[curve](F.col("x")))
            )
        )
        for curve in curves
    }
    sums = points.groupBy(*keys, "n_points").agg(
        F.var_pop("y").alias("variance"), *alias_columns(lines)
    )
    fits = (
        _closed_form_fit_columns(
            curve, [F.col(curve).a, F.col(curve).b], F.col(curve).r_squared
        )
        for curve in curves
    )
    return sums.select(*keys, "n_points", explode_records(fits))


def _fit_polynomials(
    points: DataFrame, curves: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Project y on the discrete Chebyshev polynomials, which are orthogonal over 0, ..., n - 1.

    That leaves no equations to solve, and stays accurate however long the series is.
    """
    n = F.col("n_points").cast("double")
    middle = (n - 1) / 2
    shift_2 = (n * n - 1) / 12
    shift_3 = (3 * n * n - 7) / 20
    u = F.col("x") - middle
    basis = {1: u, 2: u * u - shift_2, 3: u * (u * u - shift_3)}
    # The same polynomials by rising power of x.
    expansions = {
        1: [-middle, 1.0],
        2: [middle**2 - shift_2, -2 * middle, 1.0],
        3: [middle * (shift_3 - middle**2), 3 * middle**2 - shift_3, -3 * middle, 1.0],
    }
    sums = points.groupBy(*keys, "n_points").agg(
        F.avg("y").alias("mean"),
        F.when(F.min("y") < F.max("y"), F.var_pop("y"))
        .otherwise(0.0)
        .alias("variance"),
        *(F.avg(p * F.col("y")).alias(f"overlap_{k}") for k, p in basis.items()),
        *(F.avg(p * p).alias(f"norm_{k}") for k, p in basis.items()),
    )
    weights = {k: F.try_divide(f"overlap_{k}", f"norm_{k}") for k in basis}

    def fit(curve: str) -> dict[str, Column]:
        degree = POLYNOMIAL_DEGREES[curve]
        params = [F.col("mean"), *[F.lit(0.0)] * degree]
        explained = F.lit(0.0)
        for k in range(1, degree + 1):
            explained += weights[k] * F.col(f"overlap_{k}")
            for power, factor in enumerate(expansions[k]):
                params[power] += weights[k] * factor
        return _closed_form_fit_columns(
            curve, params, ratio_or_zero(explained, F.col("variance"))
        )

    fits = sums.select(*keys, "n_points", explode_records(map(fit, curves)))
    return fits.where(F.col("n_points") >= F.size("params"))


def _fit_nonlinear_curves(
    points: DataFrame, curves: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    def fit_series(series: pd.DataFrame) -> pd.DataFrame:
        y = series.sort_values("x").y.to_numpy()
        rows = [
            _fit_nonlinear_curve(curve, y)
            for curve in curves
            if len(y) >= _PARAMETER_COUNTS[curve]
        ]
        return pd.DataFrame(rows, columns=list(_FIT_COLUMNS))

    return apply_per_series(points, keys, fit_series, _FIT_COLUMNS)


def _fit_nonlinear_curve(curve: str, y: np.ndarray) -> tuple:
    failed = curve, len(y), False, None, None, None
    try:
        with np.errstate(all="ignore"):
            fit = NONLINEAR_FITTERS[curve](y)
    except np.linalg.LinAlgError:
        return failed
    if not np.isfinite([*fit.params, fit.squared_error]).all():
        return failed
    mean_square = fit.squared_error / len(y)
    r_squared = 1 - mean_square / y.var() if y.min() < y.max() else 0.0
    return curve, len(y), fit.converged, fit.params, np.sqrt(mean_square), r_squared
