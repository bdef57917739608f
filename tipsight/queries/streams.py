"""Queries that run the streaming jobs until all available files are processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tipsight.queries.features import BASKET_SUMMARY_SQL
from tipsight.queries.sql_parts import ORDERS_WITH_TIPS_CTES
from tipsight.queries.warehouse import MERGED_ORDERS_SQL
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import create_scratch_folder
from tipsight.streaming import aggregates, orders, scoring
from tipsight.streaming.runner import RunningStream


def _run_streaming_job(
    job: Callable[..., RunningStream], spark: SparkSession, folder: str
) -> DataFrame:
    return job(Inputs(spark, folder), create_scratch_folder(spark, "stream")).finish()


def stream_hourly_tip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Update hourly order counts and tip shares incrementally as orders arrive."""
    return _run_streaming_job(aggregates.track_hourly_shares, spark, folder)


STREAM_HOURLY_TIP_SHARE_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT date_trunc('hour', order_date) AS ts, count(*) AS num_orders,
    avg(coalesce(tip, 0)) AS tip_share, num_orders >= 30 AS is_stable
FROM tipped WHERE order_date IS NOT NULL GROUP BY ts
"""


def stream_basket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update basket features incrementally as an order's lines arrive across micro-batches."""
    return _run_streaming_job(aggregates.track_baskets, spark, folder)


STREAM_BASKET_FEATURES_SQL = BASKET_SUMMARY_SQL


def stream_user_tip_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-user state for scoring: order and tip counts and the last two tips."""
    return _run_streaming_job(aggregates.track_users, spark, folder)


STREAM_USER_TIP_STATE_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
users AS (
    SELECT user_id, count(*) AS n_orders, count(tip) AS n_labelled,
        count(*) FILTER (tip = 1) AS n_tips, max(order_date) AS last_order_date,
        list(tip ORDER BY order_date DESC, order_id DESC)
            FILTER (tip IS NOT NULL AND order_date IS NOT NULL) AS newest_first
    FROM tipped GROUP BY user_id
)
SELECT * EXCLUDE (newest_first), newest_first[1] AS tip_1, newest_first[2] AS tip_2 FROM users
"""


def stream_order_tip_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled orders from a stream-stream join of orders and tips."""
    return _run_streaming_job(orders.join_order_and_tip_streams, spark, folder)


STREAM_ORDER_TIP_JOIN_SQL = f"WITH {ORDERS_WITH_TIPS_CTES} SELECT * FROM labelled"


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate feed deliveries and drop those with a null order or user ID."""
    return _run_streaming_job(orders.ingest_deliveries, spark, folder)


STREAM_FEED_DEDUP_SQL = """
SELECT DISTINCT delivery_id, received_at, order_id, user_id, order_date, tip::INT AS tip
FROM order_feed WHERE order_id IS NOT NULL AND user_id IS NOT NULL
"""


def stream_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the streaming feed into the orders table and return the result."""
    return _run_streaming_job(orders.upsert_deliveries, spark, folder)


STREAM_ORDERS_UPSERT_SQL = MERGED_ORDERS_SQL


def stream_tip_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each prediction request with the AR(2) model."""
    return _run_streaming_job(scoring.score_requests, spark, folder)
