"""Predict from recent residuals whether the next day's tip rate will be above average."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.models.logistic import fit_per_group
from tipsight.operators.decomposition import (
    residual_lag_names,
    build_supervised_dataset,
)
from tipsight.operators.labels import predicted_tip
from tipsight.operators.metrics import binary_metrics, confusion_counts
from tipsight.operators.series import TRAIN_SHARE


def predict_next_day(
    daily_rates: DataFrame,
    keys: Sequence[str] = (),
    lags: int = 3,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Train on the earlier days of each series and return predictions for the held-out days.

    `probability` and `predicted` are null if the training days contain only one `target` class.
    """
    examples = build_supervised_dataset(
        daily_rates, keys, lags, train_share
    ).withColumns({"tip": F.col("target"), "weight": F.col("is_train").cast("int")})
    scored = fit_per_group(
        examples, residual_lag_names(lags), keys, penalise_intercept=False
    )
    return scored.filter(~F.col("is_train")).select(
        *keys,
        F.to_date("period_start").alias("order_day"),
        "target",
        F.col("score").alias("probability"),
        predicted_tip("score").alias("predicted"),
    )


def next_day_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, precision, recall and F1, with above-average days as the positive class."""
    counts = confusion_counts(predictions.withColumnRenamed("target", "tip"), keys)
    metrics = binary_metrics(counts, keys)
    return metrics.toDF(*keys, "n_days", "accuracy", "precision", "recall", "f1")
