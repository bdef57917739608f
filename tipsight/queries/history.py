"""Queries for per-user tip history and tip autocorrelation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipsight.operators import autocorrelation
from tipsight.operators import tip_history as histories
from tipsight.queries.sql_parts import USER_WINDOW_SPEC, ORDERS_WITH_TIPS_CTES
from tipsight.sources.inputs import Inputs


def tip_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with lagged tips from the user's previous 30 orders."""
    inputs = Inputs(spark, folder)
    return histories.tip_lags(inputs.orders, inputs.tips).drop("order_date")


TIP_LAGS_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT order_id, user_id, tip,
    {", ".join(f"lag(tip, {k}) OVER w AS tip_lag{k}" for k in range(1, 31))}
FROM tipped WINDOW w AS ({USER_WINDOW_SPEC})
"""


def tip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled order with the user's previous ten known tips, zero-padded."""
    inputs = Inputs(spark, folder)
    return histories.tip_history(inputs.orders, inputs.tips)


TIP_HISTORY_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT *, {", ".join(f"lag(tip, {k}, 0) OVER w AS tip_{k}" for k in range(1, 11))}
FROM rated WINDOW w AS ({USER_WINDOW_SPEC})
"""


def complete_tip_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Build an unpadded training table of tips from orders with ten prior labelled orders."""
    inputs = Inputs(spark, folder)
    return histories.tip_history(
        inputs.orders, inputs.tips, tips_only=True, complete_only=True
    )


COMPLETE_TIP_HISTORIES_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT user_id, tip, {", ".join(f"lag(tip, {k}) OVER w AS tip_{k}" for k in range(1, 11))}
FROM rated WINDOW w AS ({USER_WINDOW_SPEC}) QUALIFY row_number() OVER w > 10
"""


def tip_history_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten labelled orders, sorted by user and order date."""
    inputs = Inputs(spark, folder)
    return histories.preview_labelled_orders(inputs.orders, inputs.tips)


TIP_HISTORY_PREVIEW_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT row_number() OVER (ORDER BY user_id, order_date NULLS LAST, order_id)::INT AS row_no, *
FROM labelled QUALIFY row_no <= 10
"""


def tip_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tip probability for each combination of the user's previous two tips."""
    inputs = Inputs(spark, folder)
    return histories.tip_transitions(inputs.orders, inputs.tips)


TIP_TRANSITIONS_SQL = f"""
SELECT tip_1, tip_2, count(tip) AS n_orders, count(*) FILTER (tip = 1) AS n_tips,
    avg(tip) AS tip_rate
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) states(tip_1, tip_2)
LEFT JOIN ({TIP_HISTORY_SQL}) USING (tip_1, tip_2)
GROUP BY tip_1, tip_2
"""


def tip_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of all tips pooled into one series, up to lag 30."""
    inputs = Inputs(spark, folder)
    return autocorrelation.pooled_autocorrelation(inputs.orders, inputs.tips).drop(
        "n_tips"
    )


def _build_autocorrelation_sql(join_condition: str) -> str:
    return f"""
WITH {ORDERS_WITH_TIPS_CTES},
centred AS (
    SELECT user_id, tip - avg(tip) OVER () AS x, count(*) OVER () AS n,
        row_number() OVER (ORDER BY user_id, order_date NULLS LAST, order_id) AS place
    FROM labelled
),
later AS (SELECT *, unnest(range(least(30, n // 2) + 1)) AS k FROM centred WHERE n >= 12)
SELECT k::INT AS lag_no, count(earlier.x) AS n_pairs,
    coalesce(sum(later.x * earlier.x), 0) / nullif(sum(later.x * later.x), 0) AS acf
FROM later LEFT JOIN centred earlier ON earlier.place = later.place - k AND {join_condition}
GROUP BY k
"""


TIP_AUTOCORRELATION_SQL = _build_autocorrelation_sql("true")


def tip_autocorrelation_within_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tip autocorrelation using only pairs of orders from the same user."""
    inputs = Inputs(spark, folder)
    return autocorrelation.autocorrelation_within_user(inputs.orders, inputs.tips).drop(
        "n_tips"
    )


TIP_AUTOCORRELATION_WITHIN_USER_SQL = _build_autocorrelation_sql(
    "earlier.user_id = later.user_id"
)


def tip_partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of pooled tips and the suggested lag order."""
    inputs = Inputs(spark, folder)
    pooled_acf = autocorrelation.pooled_autocorrelation(inputs.orders, inputs.tips)
    return autocorrelation.with_partial_autocorrelation(pooled_acf).drop("acf")


def department_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ACF, PACF and suggested lag order for each department."""
    inputs = Inputs(spark, folder)
    department_acf = autocorrelation.autocorrelation_by_category(
        inputs.orders, inputs.lines, inputs.tips, "department_id"
    )
    department_pacf = autocorrelation.with_partial_autocorrelation(
        department_acf, ["department_id"]
    )
    return department_pacf.drop("significant")
