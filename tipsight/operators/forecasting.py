"""Seasonal ARIMA forecasts and backtests, with one model per series.

Results include a `status` of `fitted`, `unsettled` (not converged; uses the best model found),
`too_short` or `failed`. The last two yield null forecasts, so one bad series does not fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.functions.calendar import DAYS_PER_WEEK, HOURS_PER_DAY
from tipsight.models import sarima
from tipsight.operators.per_series import apply_per_series
from tipsight.operators.series import TRAIN_SHARE, is_training_row

STATUS_FITTED = "fitted"

# Minimum number of seasonal cycles for a forecast, and for a backtest (train and test combined).
FORECAST_SEASONS = 3
BACKTEST_SEASONS = 5

_MODEL_COLUMNS = {
    "forecast": "double",
    "coefficients": "array<double>",
    "status": "string",
}


def forecast_hours(
    hourly_df: DataFrame,
    horizon: int,
    keys: Sequence[str] = (),
    value: str = "filled_share",
) -> DataFrame:
    """Return a `forecast` of the next `horizon` hours per gap-free series, with daily seasonality.

    Coefficients are unbounded and forecasts are not clipped. `n_hours` is the history length.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one hour, not {horizon}")

    def forecast_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period_start")
        has_enough_history = len(pdf) >= FORECAST_SEASONS * HOURS_PER_DAY
        history = pdf[value].to_numpy(float) if has_enough_history else None
        forecast, coefficients, status = _fit_and_forecast(
            history, HOURS_PER_DAY, horizon, bounded=False
        )
        future_hours = pdf.period_start.to_numpy()[-1] + np.arange(
            1, horizon + 1
        ).astype("m8[h]")
        return pd.DataFrame(
            {"period_start": future_hours, "forecast": forecast}
        ).assign(n_hours=len(pdf), coefficients=[coefficients] * horizon, status=status)

    output_schema = {
        "period_start": "timestamp_ntz",
        "n_hours": "bigint",
        **_MODEL_COLUMNS,
    }
    return apply_per_series(
        hourly_df.select(*keys, "period_start", value),
        keys,
        forecast_series,
        output_schema,
    )


def backtest(
    series_df: DataFrame,
    keys: Sequence[str] = (),
    value: str = "tip_percentage",
    season: int = DAYS_PER_WEEK,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Run a fixed-origin backtest: fit on the earlier rows of each series and forecast the rest.

    Adds `is_test`, a `forecast` for the test rows, and per-series `rmse` and `coefficients`.
    Coefficients are bounded between -1 and 1.
    """
    split_df = series_df.withColumn("is_test", ~is_training_row(keys, train_share))

    def backtest_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period_start")
        train, test = (
            pdf[value][pdf.is_test == is_test].to_numpy(float)
            for is_test in (False, True)
        )
        has_enough_history = (
            len(pdf) >= BACKTEST_SEASONS * season and len(train) > season + 1
        )
        history = train if has_enough_history else None
        forecast, coefficients, status = _fit_and_forecast(
            history, season, len(test), bounded=True
        )
        return pdf.assign(
            forecast=np.concatenate([np.full(len(train), np.nan), forecast]),
            rmse=np.sqrt(np.mean((test - forecast) ** 2)),
            coefficients=[coefficients] * len(pdf),
            status=status,
        )

    passthrough_schema = {
        name: dtype for name, dtype in split_df.dtypes if name not in keys
    }
    return apply_per_series(
        split_df,
        keys,
        backtest_series,
        {**passthrough_schema, "rmse": "double", **_MODEL_COLUMNS},
    )


def get_unfitted_series(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and `status` of each series without a converged model."""
    return (
        results.where(F.col("status") != STATUS_FITTED)
        .select(*keys, "status")
        .distinct()
    )


def _fit_and_forecast(
    history: np.ndarray | None, season: int, horizon: int, bounded: bool
) -> tuple[np.ndarray, np.ndarray | None, str]:
    """Return the forecast, coefficients and status. `history` is None if a series is too short."""
    nan_forecast = np.full(horizon, np.nan)
    if history is None:
        return nan_forecast, None, "too_short"
    with np.errstate(all="ignore"):
        coefficients = sarima.fit(history, season, bounded)
        forecast = sarima.forecast(history, coefficients, season, horizon)
        has_converged = (
            sarima.find_better_neighbour(history, coefficients, season, bounded) is None
        )
    if not np.isfinite(forecast).all():
        return nan_forecast, None, "failed"
    return forecast, coefficients, STATUS_FITTED if has_converged else "unsettled"
