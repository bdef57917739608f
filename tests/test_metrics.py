from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import compute_auc, load_sorted_orders
from tests.support import collect_sorted_rows
from tipsight.operators import metrics
from tipsight.queries.evaluation import approx_history_roc_auc


def test_auc_gives_tied_scores_half_credit(spark, tiny_blocks):
    rows = [("both", 0, 0.1), ("both", 0, 0.5), ("both", 1, 0.5), ("both", 1, 0.9)]
    rows += [("tipped", 1, 0.3), ("untipped", 0, 0.3)]
    scored_df = spark.createDataFrame(rows, "name string, tip int, score double")
    expected = [("both", 2, 2, 0.875), ("tipped", 1, 0, None), ("untipped", 0, 1, None)]
    assert collect_sorted_rows(metrics.roc_auc(scored_df, ["name"])) == expected
    estimates = collect_sorted_rows(metrics.approximate_roc_auc(scored_df, ["name"]))
    assert estimates == [pytest.approx(row, abs=0.005) for row in expected]


def test_approximate_auc_is_accurate_for_nearly_equal_scores(spark):
    tip = (F.col("id") % 10 == 0).cast("int")
    score = 0.5 + 1e-9 * (F.rand(1) + tip / 3)
    scored_df = spark.range(100_000, numPartitions=8).select(
        tip.alias("tip"), score.alias("score")
    )
    exact_auc = metrics.roc_auc(scored_df).first().auc
    assert exact_auc > 0.7
    assert metrics.approximate_roc_auc(scored_df).first().auc == pytest.approx(
        exact_auc, abs=0.005
    )


def test_monthly_approximate_auc_matches_reference(spark, folder):
    orders = load_sorted_orders(folder, "rated")
    tips_by_user = orders.groupby("user_id").tip
    orders["score"] = (
        (tips_by_user.cumsum() - orders.tip) / tips_by_user.cumcount()
    ).fillna(0.500111)
    expected = [
        (
            month.start_time.date(),
            rows.tip.sum(),
            len(rows) - rows.tip.sum(),
            pytest.approx(compute_auc(rows.tip, rows.score), abs=0.005),
        )
        for month, rows in orders.groupby(orders.order_date.dt.to_period("M"))
    ]
    assert collect_sorted_rows(approx_history_roc_auc(spark, folder)) == expected


def test_never_predicted_class_has_zero_precision_recall_and_f1(spark):
    predictions_df = spark.createDataFrame(
        [(0, 0, 3), (1, 0, 1)], "tip int, predicted int, n bigint"
    )
    counts = metrics.confusion_counts(predictions_df, weight="n")
    assert collect_sorted_rows(metrics.confusion_matrix(counts)) == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert collect_sorted_rows(metrics.binary_metrics(counts)) == [(4, 0.75, 0, 0, 0)]
    assert collect_sorted_rows(metrics.classification_report(counts)) == [
        ("0", 0.75, 1, 6 / 7, 3),
        ("1", 0, 0, 0, 1),
        ("macro", 0.375, 0.5, 3 / 7, 4),
        ("weighted", 0.5625, 0.75, pytest.approx(9 / 14), 4),
    ]
