"""Fit long-term trends to the tip rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.errors import NotEnoughData
from tipsight.functions.periods import period_label
from tipsight.operators.labels import (
    labelled_orders,
    expand_orders_by_category,
    with_tips,
)
from tipsight.operators.rates import (
    elapsed_week_rates,
    count_by_period,
    tip_percentages,
)
from tipsight.operators.series import series_row_index
from tipsight.operators.trends import evaluate_curve, fit_trends, with_trend_line
from tipsight.operators.volume import WEEK_THRESHOLD, report_threshold_impact
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import materialize

# Minimum labelled order count for a week to be included in the elapsed-week trend fit.
MIN_ELAPSED_WEEK_ORDERS = 1000


def weekly_trend(
    inputs: Inputs, min_orders: int = WEEK_THRESHOLD.min_orders
) -> DataFrame:
    """Return the tip rate per calendar week with a square-root trend.

    The trend is fitted only on weeks with at least `min_orders` orders.
    """
    orders = with_tips(inputs.orders, inputs.tips)
    counts = materialize(count_by_period(orders, "W", keep_undated=True))
    if counts.filter(F.col("n_labelled") > 0).isEmpty():
        raise NotEnoughData("No order has a label")
    report_threshold_impact("Weekly floor", counts, min_orders)
    rates = tip_percentages(counts.dropna(subset="period_start"), min_labelled=0)
    rates = rates.withColumn("kept", F.col("n_orders") >= min_orders)
    return with_trend_line(
        rates, "sqrt", F.when(F.col("kept"), F.col("tip_percentage"))
    ).select(
        F.to_date("period_start").alias("week_start"),
        "n_orders",
        "kept",
        "tip_percentage",
        "a",
        "b",
        "r_squared",
        "fitted",
    )


def elapsed_week_trend(
    inputs: Inputs, min_orders: int = MIN_ELAPSED_WEEK_ORDERS
) -> DataFrame:
    """Return the tip rate by week number since the first order, with a square-root trend."""
    rates = elapsed_week_rates(inputs.orders, inputs.tips)
    rates = rates.withColumn("kept", F.col("total_orders") >= min_orders)
    rate_to_fit = F.when(F.col("kept"), F.col("tip_percentage"))
    return with_trend_line(rates, "sqrt", rate_to_fit, x=F.col("week_no")).drop(
        "r_squared"
    )


def compute_rate_trend(
    inputs: Inputs, period: str = "M", curve: str = "linear"
) -> DataFrame:
    """Return the tip rate, display label and fitted `curve` value per period, for plotting."""
    counts = count_by_period(labelled_orders(inputs.orders, inputs.tips), period)
    rates = materialize(tip_percentages(counts))
    fit = fit_trends(rates, [curve]).select(F.struct("params", "r_squared")).scalar()
    return rates.withColumns({"fit": fit, "x": series_row_index([])}).select(
        "period_start",
        period_label("period_start", period).alias("period_label"),
        "n_orders",
        "tip_percentage",
        evaluate_curve(curve, F.col("fit.params"), F.col("x")).alias("fitted"),
        "fit.r_squared",
    )


def compute_rates_by_category(
    inputs: Inputs, category: str, period: str, min_orders: int = 1
) -> DataFrame:
    """Compute the tip rate of labelled orders by period and by the order line column `category`."""
    category_orders = expand_orders_by_category(
        labelled_orders(inputs.orders, inputs.tips), inputs.lines, category
    )
    return tip_percentages(
        count_by_period(category_orders, period, [category]), min_orders
    )
