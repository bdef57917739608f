from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    assert_local_optimum,
    load_sorted_orders,
    compute_rate_series,
    run_sarima,
)
from tests.support import collect_sorted_rows, run_sql, create_series_df
from tipsight import Inputs, NotEnoughData
from tipsight.models import sarima
from tipsight.operators.forecasting import backtest, forecast_hours, get_unfitted_series
from tipsight.plans.forecasts import forecast_tip_share, prepare_category_hourly_shares
from tipsight.queries import forecasts

HOUR = timedelta(hours=1)


def test_sarima_fit_recovers_true_coefficients():
    true_coefficients = [0.5, -0.3, 0.3, -0.6]
    season = 7
    values = [0.0] * (season + 2)
    for shock in np.random.default_rng(0).normal(size=3000):
        values.append(
            sarima.forecast(np.array(values), true_coefficients, season, 1)[0] + shock
        )
    assert sarima.fit(np.array(values), season, bounded=True) == pytest.approx(
        true_coefficients, abs=0.1
    )


def test_fit_failures_are_isolated_per_series(spark):
    daily_pattern = np.random.default_rng(1).random(24)
    values_by_name = {
        "repeating": np.tile(daily_pattern, 3),
        "short": np.tile(daily_pattern, 3)[1:],
        "broken": [np.inf] * 80,
    }
    hourly_df = create_series_df(spark, values_by_name, HOUR)
    result = forecast_hours(hourly_df, 48, ["name"], "tip_percentage").cache()
    repeating_rows = collect_sorted_rows(
        result.where("name = 'repeating'"), "period_start", "forecast"
    )
    assert [forecast for _, forecast in repeating_rows] == list(
        np.tile(daily_pattern, 2)
    )
    unfitted_df = get_unfitted_series(result, ["name"])
    assert collect_sorted_rows(unfitted_df) == [
        ("broken", "failed"),
        ("short", "too_short"),
    ]
    unfitted_forecasts_df = result.where("name != 'repeating'")
    assert (
        collect_sorted_rows(unfitted_forecasts_df, "forecast", "coefficients")
        == [(None, None)] * 96
    )


def test_non_converged_fit_is_flagged(spark, monkeypatch):
    monkeypatch.setattr(sarima, "fit", lambda *_: np.zeros(4))
    noise_df = create_series_df(
        spark, {"noise": np.random.default_rng(3).normal(50, 5, 50)}
    )
    assert collect_sorted_rows(
        get_unfitted_series(backtest(noise_df, ["name"]), ["name"])
    ) == [("noise", "unsettled")]


def test_all_series_below_min_orders_are_returned_and_logged(
    spark, awkward_folder, job_log
):
    result = prepare_category_hourly_shares(
        Inputs(spark, awkward_folder), "product_id", min_orders=10_000
    )
    assert collect_sorted_rows(result.too_quiet, "product_id") == [
        (product,) for product in range(60)
    ]
    assert all(f"product_id={product}," in job_log.text for product in range(60))


def test_holdout_days_do_not_leak_into_coefficients(spark):
    values = np.random.default_rng(2).normal(50, 5, 50)
    values_by_name = {
        "plain": values,
        "changed": [*values[:40], *[0] * 10],
        "short": values[:34],
    }
    results = backtest(create_series_df(spark, values_by_name), ["name"])
    changed, plain, short = collect_sorted_rows(
        results.select("name", "coefficients", "rmse").distinct()
    )
    assert changed[1] == plain[1] and changed[2] > plain[2]
    assert short == ("short", None, None)


def test_handles_sentinel_dates(spark):
    days = [datetime.min, datetime(2024, 1, 1), datetime(9999, 12, 31)]
    schema = "period_start timestamp_ntz, tip_percentage double"
    series_df = spark.createDataFrame([(day, 50.0) for day in days], schema)
    backtest_df = backtest(series_df)
    assert collect_sorted_rows(backtest_df, "period_start", "is_test") == list(
        zip(days, [False, False, True])
    )
    forecast_df = forecast_hours(series_df, 1, value="tip_percentage")
    assert collect_sorted_rows(forecast_df, "period_start") == [(days[-1] + HOUR,)]


def test_overall_forecast_matches_reference(spark, medium_folder):
    result = (
        forecasts.tip_forecast_job(spark, medium_folder).toPandas().sort_values("ts")
    )
    history = result[~result.is_forecast]
    future = result[result.is_forecast]
    hours = (
        run_sql(medium_folder, forecasts.HOURLY_TIP_SHARE_SQL)
        .to_pandas()
        .sort_values("ts")
    )
    high_volume_hours = hours.ts[hours.num_orders >= 30]
    expected = hours[hours.ts.between(high_volume_hours.min(), high_volume_hours.max())]

    assert list(result.ts) == list(
        pd.date_range(
            high_volume_hours.min(), high_volume_hours.max() + 168 * HOUR, freq="h"
        )
    )
    assert list(history.num_orders) == list(expected.num_orders)
    np.testing.assert_allclose(history.tip_share, expected.tip_share)
    np.testing.assert_allclose(
        history.d_tip_share, expected.tip_share.diff(), atol=1e-12
    )
    assert history.coefficients.isna().all()
    assert future[["num_orders", "d_tip_share"]].isna().all(axis=None)

    filled = expected.tip_share.ffill()
    coefficients = np.array(future.coefficients.iloc[0])
    assert_local_optimum(filled, coefficients, 24)
    np.testing.assert_allclose(
        future.tip_share, run_sarima(filled, coefficients, 24, 168)[1]
    )


def test_min_orders_and_horizon_are_configurable(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    single_hour_result = forecast_tip_share(inputs, min_orders=30, horizon=5)
    assert (
        collect_sorted_rows(single_hour_result.where("is_forecast"), "tip_share")
        == [(None,)] * 5
    )
    with pytest.raises(NotEnoughData, match="No hour has 5000"):
        forecast_tip_share(inputs, min_orders=5000)


def test_department_forecasts_match_reference(spark, medium_folder, job_log):
    result = (
        forecasts.department_sarima_forecast(spark, medium_folder)
        .toPandas()
        .sort_values("ts")
    )
    hours = run_sql(medium_folder, forecasts.DEPARTMENT_STABLE_HOURS_SQL).to_pandas()
    assert set(result.department_id) == set(hours.department_id)
    assert "no hour has 20 orders: 1" in job_log.text
    for department, history in hours.sort_values("ts").groupby("department_id"):
        future = result[result.department_id == department]
        assert list(future.ts) == [
            history.ts.max() + step * HOUR for step in range(1, 25)
        ]
        assert set(future.n_hours) == {len(history)}
        if len(history) < 72:
            assert future[["forecast", "coefficients"]].isna().all(axis=None)
            assert f"department_id={department}, status=too_short" in job_log.text
            continue
        coefficients = np.array(future.coefficients.iloc[0])
        assert_local_optimum(history.filled_share, coefficients, 24)
        expected = run_sarima(history.filled_share, coefficients, 24, 24)[1]
        np.testing.assert_allclose(future.forecast, expected)


def test_aisle_backtests_match_reference(spark, folder):
    series = compute_rate_series(folder, "aisle_id", "day", 10)
    results = forecasts.aisle_sarima_backtest(spark, folder).collect()
    assert {result.aisle_id for result in results} == set(series)
    for result in results:
        y = series[result.aisle_id]
        assert (result.n_days, result.n_train) == (len(y), len(y) * 4 // 5)
        if len(y) < 35:
            assert (result.coefficients, result.rmse) == (None, None)
            continue
        train, test = np.split(y, [result.n_train])
        assert_local_optimum(train, np.array(result.coefficients), 7, limit=1)
        expected_forecast = run_sarima(train, result.coefficients, 7, len(test))[1]
        assert result.rmse == pytest.approx(
            np.sqrt(np.mean((test - expected_forecast) ** 2))
        )


def test_daily_backtest_matches_reference(spark, folder, job_log):
    result = (
        forecasts.daily_backtest_job(spark, folder).toPandas().sort_values("order_day")
    )
    orders = load_sorted_orders(folder, "labelled")
    days = (
        orders.groupby(orders.order_date.dt.date)
        .tip.agg(["mean", "size"])
        .query("size >= 10")
    )
    y = 100 * days["mean"]
    n_train = len(days) * 4 // 5
    trend = y.rolling(7, center=True).mean()
    phase_means = (y - trend).groupby(np.arange(len(y)) % 7).mean()
    seasonal = np.resize(phase_means - phase_means.mean(), len(y))

    assert list(result.order_day) == list(days.index)
    assert f"orders_removed={len(orders) - days['size'].sum()}," in job_log.text
    total_removed = len(load_sorted_orders(folder)) - days["size"].sum()
    assert f"counting the unlabelled ones: {total_removed}" in job_log.text
    np.testing.assert_allclose(result.trend, trend)
    np.testing.assert_allclose(result.seasonal, seasonal)
    np.testing.assert_allclose(result.residual, y - trend - seasonal)

    coefficients = np.array(result.coefficients.iloc[0])
    expected_forecast = run_sarima(y[:n_train], coefficients, 7, len(y) - n_train)[1]
    assert_local_optimum(y[:n_train], coefficients, 7, limit=1)
    assert list(result.is_test) == [row >= n_train for row in range(len(y))]
    np.testing.assert_allclose(result.forecast, [np.nan] * n_train + expected_forecast)
    np.testing.assert_allclose(
        result.rmse, np.sqrt(np.mean((y[n_train:] - expected_forecast) ** 2))
    )
