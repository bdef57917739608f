from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, create_series_df
from tipsight.operators import rates, series, volume, weekends
from tipsight.operators.decomposition import decompose, decompose_hourly, hour_profile
from tipsight.plans.seasonality import analyse_seasonality

MONDAY = datetime(2024, 1, 1)
SATURDAY = datetime(2024, 1, 6)
WEEK = timedelta(weeks=1)


def build_period_counts(spark, tips, period):
    return rates.count_by_period(
        spark.createDataFrame(tips, "order_date timestamp_ntz, tip int"), period
    )


def test_hourly_series_handles_empty_hours_and_null_labels(spark):
    tips = [
        (MONDAY.replace(hour=hour), tip) for hour, tip in [(9, 1), (9, None), (11, 1)]
    ]
    counts_df = build_period_counts(spark, tips, "H")
    shares = [
        row[1:]
        for row in collect_sorted_rows(series.prepare_forecast_shares(counts_df, 1))
    ]
    assert shares == [(2, 0.5, None, 0.5), (0, None, None, 0.5), (1, 1.0, None, 1.0)]
    decomposed = collect_sorted_rows(
        decompose_hourly(counts_df), "period_start", "tip_percentage", "trend"
    )
    assert [row[1:] for row in decomposed] == [(100, None), (0, None), (100, None)]
    assert hour_profile(counts_df).isEmpty()


def test_trims_only_leading_and_trailing_low_volume_periods(spark):
    tips = [
        (MONDAY.replace(hour=h), 1)
        for h, n in enumerate([1, 5, 2, 6, 2])
        for _ in range(n)
    ]
    trimmed_df = series.trim_low_volume_ends(build_period_counts(spark, tips, "H"), 5)
    assert [row[1] for row in collect_sorted_rows(trimmed_df)] == [5, 2, 6]


def test_weekend_adjustment_clips_tips_per_order(spark):
    tips = [
        (MONDAY, 1),
        *[(MONDAY, 0)] * 3,
        (SATURDAY, 1),
        (SATURDAY, 0),
        (SATURDAY + WEEK, 1),
    ]
    adjusted_df = weekends.weekend_adjusted_rates(
        build_period_counts(spark, tips, "D"), "D"
    )
    assert collect_sorted_rows(adjusted_df, "period_start", "weekly_adjusted") == [
        (MONDAY, 25),
        (SATURDAY, 37.5),
        (SATURDAY + WEEK, None),
    ]


def test_weekday_rate_defaults_to_zero_without_weekday_orders(spark):
    counts_df = build_period_counts(spark, [(SATURDAY, 1), (SATURDAY, 0)], "D")
    assert collect_sorted_rows(weekends.weekend_gap(counts_df)) == [(0, 50, 50)]
    weekly_gap_df = weekends.weekend_gap_by_period(counts_df, ["W"])
    assert collect_sorted_rows(weekly_gap_df) == [("W", date(2024, 1, 1), 0, 50, 50)]
    assert collect_sorted_rows(
        weekends.with_weekend_adjusted_rates(counts_df), "weekly_adjusted"
    ) == [(25,)]


def test_decomposition_with_even_seasonal_period(spark):
    df = create_series_df(spark, {"long": [1, 5, 3, 7, 5, 9], "short": [1, 5, 3]})
    components = (
        decompose(df, 2, ["name"]).orderBy("name", "period_start").toArrow().to_pydict()
    )
    assert components["trend"] == [None, 3.5, 4.5, 5.5, 6.5, None] + [None] * 3
    assert components["seasonal"] == [-1.5, 1.5] * 3 + [None] * 3
    assert components["residual"] == [None, 0, 0, 0, 0, None] + [None] * 3


def test_training_split_uses_exact_fraction(spark):
    df = create_series_df(spark, {"only": range(90)})
    assert (
        df.select(series.is_training_row([], 0.7).alias("early"))
        .filter("early")
        .count()
        == 63
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        series.is_training_row([], 1.0)


def test_volume_filter_logs_removed_order_count(make_inputs, job_log):
    inputs = make_inputs(
        orders=[(1, 1, MONDAY), (2, 1, MONDAY), (3, 1, SATURDAY), (4, 1, None)]
    )
    filtered_df = volume.filter_high_volume_periods(
        inputs.orders, volume.VolumeThreshold("day", "D", 2)
    )
    assert collect_sorted_rows(filtered_df, "order_id", "day_start") == [
        (1, MONDAY.date()),
        (2, MONDAY.date()),
    ]
    assert "orders_removed=2, periods_kept=1, orders_kept=2" in job_log.text


def test_seasonality_analysis_excludes_low_volume_days(make_inputs, job_log):
    days = [MONDAY + timedelta(day) for day in range(28)]
    timestamps = [day.replace(hour=hour) for day in days for hour in (0, 23)]
    tips = [ts.hour == 23 or ts.weekday() >= 5 for ts in timestamps]
    timestamps, tips = [*timestamps, MONDAY - WEEK, None], [*tips, False, False]
    inputs = make_inputs(
        orders=[(order_id, 1, ts) for order_id, ts in enumerate(timestamps)],
        tips=list(enumerate(tips)),
    )
    analysis = analyse_seasonality(inputs, min_orders=2)
    assert "orders_removed=2, periods_kept=28, orders_kept=56" in job_log.text
    assert collect_sorted_rows(analysis.weekend_gap) == [(50, 100, 50)]
    assert collect_sorted_rows(analysis.trends) == [
        ("monthly_adjusted", 50, 0, 0),
        ("weekly_adjusted", 50, 0, 0),
    ]
    assert collect_sorted_rows(analysis.hour_profile, "hour_of_day", "raw_percentage")[
        22:
    ] == [(22, 0), (23, 100)]
    assert analysis.next_day_metrics.first().n_days == 4
