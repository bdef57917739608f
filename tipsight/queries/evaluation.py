"""Evaluation metrics for the baseline model, which predicts the mean of a user's prior tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipsight.functions.periods import period_start_date
from tipsight.operators import metrics
from tipsight.operators.labels import expand_orders_by_category
from tipsight.operators.tip_history import compute_baseline_scores
from tipsight.queries.sql_parts import (
    USER_WINDOW_SPEC,
    PRECEDING_ROWS_FRAME,
    ORDERS_WITH_TIPS_CTES,
    members,
)
from tipsight.sources.inputs import Inputs

_SCORED_CTE = f"""{ORDERS_WITH_TIPS_CTES},
scored AS (
    SELECT *, coalesce(sum(tip) OVER w / count(tip) OVER w, 0.500111) AS score,
        (score > 0.5)::INT AS predicted
    FROM rated WINDOW w AS ({USER_WINDOW_SPEC} {PRECEDING_ROWS_FRAME})
)"""


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return compute_baseline_scores(inputs.orders, inputs.tips)


def history_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by actual and predicted tip label."""
    return metrics.confusion_matrix(metrics.confusion_counts(_scores(spark, folder)))


HISTORY_CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_CTE}
SELECT tip AS actual, predicted, count(order_id) AS n_orders
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(tip, predicted)
LEFT JOIN scored USING (tip, predicted) GROUP BY ALL
"""


def history_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.classification_report(
        metrics.confusion_counts(_scores(spark, folder))
    )


HISTORY_CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_CTE},
classes AS (
    SELECT k::VARCHAR AS row_name,
        coalesce(avg((tip = k)::INT) FILTER (predicted = k), 0) AS p,
        coalesce(avg((predicted = k)::INT) FILTER (tip = k), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        count(*) FILTER (tip = k) AS n
    FROM range(2) labels(k) LEFT JOIN scored ON true GROUP BY k
)
SELECT row_name, p AS class_precision, r AS class_recall, f AS class_f1, n AS support FROM classes
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
    sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM classes
"""


def department_binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each department's orders."""
    inputs = Inputs(spark, folder)
    keys = ["department_id"]
    scored = expand_orders_by_category(
        compute_baseline_scores(inputs.orders, inputs.tips), inputs.lines, *keys
    )
    return metrics.binary_metrics(metrics.confusion_counts(scored, keys), keys)


DEPARTMENT_BINARY_METRICS_SQL = f"""
WITH {_SCORED_CTE}, {members("department_id", "scored")}
SELECT department_id, count(*) AS n_orders, avg((tip = predicted)::INT) AS accuracy,
    coalesce(avg(tip) FILTER (predicted = 1), 0) AS tip_precision,
    coalesce(avg(predicted) FILTER (tip = 1), 0) AS tip_recall,
    coalesce(2 * tip_precision * tip_recall / nullif(tip_precision + tip_recall, 0), 0) AS tip_f1
FROM members GROUP BY department_id
"""


def history_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the baseline scores."""
    return metrics.roc_auc(_scores(spark, folder))


HISTORY_ROC_AUC_SQL = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT tip, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
    FROM scored
)
SELECT count(*) FILTER (tip = 1) AS n_tipped, count(*) FILTER (tip = 0) AS n_untipped,
    (sum(place * tip) - n_tipped * (n_tipped + 1) / 2) / nullif(n_tipped * n_untipped, 0) AS auc
FROM ranked
"""


def approx_history_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the monthly ROC AUC to within 0.005 for low-cost model monitoring."""
    scored = _scores(spark, folder).withColumn(
        "month_start", period_start_date("order_date", "M")
    )
    return metrics.approximate_roc_auc(scored, ["month_start"])
