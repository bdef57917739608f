"""Tip rates by calendar period.

Orders are first aggregated to counts per period. Downstream steps use those aggregates, whose size
depends on the calendar and the series keys rather than the number of orders. With no keys, the
whole table is treated as a single series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.functions.calendar import (
    DAY_NAMES,
    MONTH_NAMES,
    SEASON_NAMES,
    season_of_month,
    whole_weeks_between,
)
from tipsight.functions.numeric import percentage, rounded_percentage
from tipsight.functions.periods import period_start
from tipsight.operators.frames import create_literal_df, explode_records
from tipsight.operators.labels import filter_dated, labelled_orders

COUNT_COLUMNS = ("n_orders", "n_labelled", "n_tips")


def count_by_period(
    orders_with_tips: DataFrame,
    period: str,
    keys: Sequence[str] = (),
    keep_undated: bool = False,
) -> DataFrame:
    """Compute `n_orders`, `n_labelled` and `n_tips` for each `period_start` that has orders.

    With `keep_undated`, undated orders are counted under a null `period_start`.
    """
    orders = orders_with_tips if keep_undated else filter_dated(orders_with_tips)
    start = period_start("order_date", period).alias("period_start")
    return orders.groupBy(*keys, start).agg(
        F.count("*").alias("n_orders"),
        F.count("tip").alias("n_labelled"),
        F.count_if(F.col("tip") == 1).alias("n_tips"),
    )


def roll_up(counts: DataFrame, period: str, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up period counts to a coarser granularity."""
    start = period_start("period_start", period).alias("period_start")
    return counts.groupBy(*keys, start).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def roll_up_to_periods(
    counts: DataFrame, periods: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up period counts to several granularities in one pass, identified by `period_code`."""
    starts = (
        {"period_code": code, "period_start": period_start("period_start", code)}
        for code in periods
    )
    return (
        counts.select(*keys, explode_records(starts), *COUNT_COLUMNS)
        .groupBy(*keys, "period_code", "period_start")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )


def tip_percentages(counts: DataFrame, min_labelled: int = 1) -> DataFrame:
    """Add the `tip_percentage` of labelled orders, dropping periods below `min_labelled`."""
    eligible_periods = counts.filter(F.col("n_labelled") >= min_labelled)
    return eligible_periods.withColumn(
        "tip_percentage", percentage(F.col("n_tips"), F.col("n_labelled"))
    )


def elapsed_week_rates(orders: DataFrame, tips: DataFrame) -> DataFrame:
    """Compute the tip rate per `week_no`, the number of whole weeks since the earliest order."""
    first_order_date = orders.select(F.min("order_date")).scalar()
    return (
        filter_dated(labelled_orders(orders, tips))
        .withColumn(
            "week_no", whole_weeks_between(first_order_date, F.col("order_date"))
        )
        .groupBy("week_no")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("tip").alias("tipped_orders"),
            percentage(F.sum("tip"), F.count("*")).alias("tip_percentage"),
        )
    )


def calendar_profiles(orders: DataFrame, tips: DataFrame) -> DataFrame:
    """Compute the tip rate by hour, weekday, month and season, rounded to two decimals.

    All weekdays, months and seasons are included. Hours are included only if they have orders.
    """
    date_parts = {"hour": F.hour, "weekday": F.weekday, "month": F.month}
    counts = (
        filter_dated(labelled_orders(orders, tips))
        .groupBy(
            *(extract("order_date").alias(name) for name, extract in date_parts.items())
        )
        .agg(F.count("*").alias("n_orders"), F.sum("tip").alias("n_tips"))
        .withColumn("season", season_of_month(F.col("month")))
    )
    buckets = (
        {"profile": name, "ordinal": F.col(name)} for name in [*date_parts, "season"]
    )
    bucket_counts = counts.select(explode_records(buckets), "n_orders", "n_tips")
    bucket_names = create_literal_df(
        orders.sparkSession,
        [
            *(("weekday", *entry) for entry in enumerate(DAY_NAMES)),
            *(("month", *entry) for entry in enumerate(MONTH_NAMES, 1)),
            *(("season", *entry) for entry in enumerate(SEASON_NAMES, 1)),
        ],
        {"profile": "string", "ordinal": "int", "bucket_name": "string"},
    )
    return (
        bucket_counts.unionByName(bucket_names, allowMissingColumns=True)
        .groupBy("profile", "ordinal")
        .agg(
            F.coalesce(F.max("bucket_name"), F.col("ordinal").cast("string")).alias(
                "bucket_name"
            ),
            F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
            rounded_percentage(F.sum("n_tips"), F.sum("n_orders")).alias(
                "tip_percentage"
            ),
        )
    )
