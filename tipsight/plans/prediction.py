"""Predict missing tips with the random forest model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.models.autoregression import TipImputer
from tipsight.models.forest import ForestModel, ForestSettings
from tipsight.operators.feature_table import build_feature_table
from tipsight.operators.frames import explode_records
from tipsight.operators.joins import sort_merge_join, join_many_to_one
from tipsight.operators.labels import with_data_split, with_tips
from tipsight.operators.metrics import accuracy, classification_report, confusion_counts
from tipsight.operators.tip_history import get_latest_tips
from tipsight.plans.features import build_features_with_storage
from tipsight.plans.forecasts import save_forecast
from tipsight.reporting import log, log_summary
from tipsight.sources.csv_files import read_csv, write_csv
from tipsight.sources.inputs import Inputs
from tipsight.sources.schemas import require_columns
from tipsight.sources.storage import (
    Materialiser,
    Workspace,
    child,
    materialize,
    release_shuffle_files,
)

PREDICTIONS_FILE = "predictions.csv"


@dataclass(frozen=True)
class ForestRun:
    """A trained random forest, its `training` features and its scores on `unseen` orders."""

    forest: ForestModel
    training: DataFrame
    unseen: DataFrame
    holdout_accuracy: float | None

    def scores(self) -> DataFrame:
        """Return the labelled orders with `is_test`, `tip_proba` and the `predicted` tip."""
        is_test = F.col("subset") == "test"
        scored = score_subsets(self.forest, self.training).unionByName(
            self.unseen.filter(is_test)
        )
        return scored.select(
            "order_id", "tip", is_test.alias("is_test"), "tip_proba", "predicted"
        )

    def predictions(self) -> DataFrame:
        """Return the predicted `tip` for each unlabelled order."""
        unlabelled = self.unseen.filter(F.col("subset") == "score")
        return unlabelled.select("order_id", F.col("predicted").alias("tip"))


@dataclass(frozen=True)
class Submission:
    """The saved template predictions, and the hourly tip shares with next week's forecast."""

    predictions: DataFrame
    forecast: DataFrame


def train_and_evaluate(
    features: DataFrame,
    forest: ForestSettings = ForestSettings(),
    keep: Materialiser = materialize,
) -> ForestRun:
    """Train on a stored feature table and log the holdout metrics.

    The metrics are optimistic because user features cover the full history and the split is random.
    Use `compare_on_latest_orders` for a realistic evaluation.
    """
    require_columns(features, ["order_id", "tip"], "the feature table")
    features = with_data_split(features, seed=forest.seed)
    training = features.filter(F.col("subset") == "train")
    model = ForestModel.train(training, forest)
    unseen_scores = keep(
        score_subsets(model, features.filter(F.col("subset") != "train"))
    )
    return ForestRun(model, training, unseen_scores, report_holdout(unseen_scores))


def score_subsets(forest: ForestModel, features: DataFrame) -> DataFrame:
    """Score each order and return its `tip`, `subset`, `tip_proba` and `predicted` tip."""
    return forest.score(features).select(
        "order_id", "tip", "subset", "tip_proba", "predicted"
    )


def report_holdout(scores: DataFrame, title: str = "Holdout") -> float | None:
    """Log per-class precision, recall and F1 on the test set, and return the accuracy."""
    confusion = confusion_counts(scores.filter(F.col("subset") == "test"))
    holdout_accuracy = confusion.select(accuracy()).first()[0]
    log.info("%s accuracy: %s", title, holdout_accuracy)
    log_summary(title, classification_report(confusion))
    return holdout_accuracy


def predict_template(
    inputs: Inputs, output: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Save the features, train the model, and write the full template with predicted tips.

    Template rows for unknown or already labelled orders are retained with a null tip.
    """
    template = inputs.template
    with Workspace(inputs.spark) as work:
        run = _build_and_train(inputs, output, forest, work)
        predictions = materialize(
            join_many_to_one(template, run.predictions(), "order_id", "left")
        )
    if predictions.dropna(subset="tip").isEmpty():
        log.warning(
            "The template names no unlabelled order, so it is saved without predictions"
        )
    _write_in_template_order(predictions, output)
    return predictions.select(
        "row_index",
        "order_id",
        F.col("tip").isNotNull().alias("scored"),
        "tip",
        F.lit(run.holdout_accuracy).cast("double").alias("holdout_accuracy"),
    )


def submit_predictions(
    inputs: Inputs, output: str, forest: ForestSettings = ForestSettings()
) -> Submission:
    """Save all predictions, overwrite them with the scored template rows, and save the forecast."""
    spark, template = inputs.spark, inputs.template
    path = child(output, PREDICTIONS_FILE)
    with Workspace(spark) as work:
        write_csv(_build_and_train(inputs, output, forest, work).predictions(), path)

    with Workspace(spark) as work:
        predictions = read_csv(
            spark, path, {"order_id": "bigint", "tip": "int"}, work.materialize
        )
        matched = materialize(join_many_to_one(template, predictions, "order_id"))
    _write_in_template_order(matched, output)
    return Submission(
        matched.select("row_index", "order_id", "tip"), save_forecast(inputs, output)
    )


def compare_on_latest_orders(
    inputs: Inputs, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Hold out each user's latest label and compare the models' accuracy on those orders.

    Held-out labels are excluded from both training and feature computation. `previous_tip` is a
    naive baseline that predicts the user's previous tip.
    """
    with Workspace(inputs.spark) as work:
        return materialize(_count_correct(_predict_latest_orders(inputs, forest, work)))


def _build_and_train(
    inputs: Inputs, output: str, forest: ForestSettings, work: Workspace
) -> ForestRun:
    features = build_features_with_storage(inputs, output, work.materialize)
    return train_and_evaluate(features, forest, work.materialize)


def _predict_latest_orders(
    inputs: Inputs, forest: ForestSettings, work: Workspace
) -> DataFrame:
    orders, lines = inputs.orders, inputs.lines
    latest = F.col("latest")
    holdout = work.materialize(
        get_latest_tips(with_tips(orders, inputs.tips), 2)
        .filter(F.size(latest) == 2)
        .select(
            latest[0].order_id.alias("order_id"),
            latest[0].tip.alias("tip"),
            latest[1].tip.alias("previous_tip"),
        )
    )
    if holdout.isEmpty():
        return holdout.withColumns({"forest": F.lit(0), "autoregression": F.lit(0)})
    training_tips = work.materialize(
        sort_merge_join(inputs.tips, holdout, "order_id", "left_anti")
    )

    def predict_with_forest(keep: Materialiser) -> DataFrame:
        features = build_feature_table(orders, lines, training_tips, keep=keep)
        scored = ForestModel.train(features, forest).score(
            features.filter(F.col("tip").isNull())
        )
        return scored.select("order_id", F.col("predicted").alias("forest"))

    def predict_with_autoregression(keep: Materialiser) -> DataFrame:
        order_tips = keep(with_tips(orders, training_tips))
        scored = (
            TipImputer.train(order_tips).fill(order_tips).dropna(subset="tip_proba")
        )
        return scored.select("order_id", F.col("tip").alias("autoregression"))

    # Run sequentially so only one model's tables and shuffle files are on disk at a time.
    for predict in (predict_with_autoregression, predict_with_forest):
        with Workspace(inputs.spark) as model_work:
            predictions = work.materialize(predict(model_work.materialize))
        holdout = sort_merge_join(holdout, predictions, "order_id")
        release_shuffle_files(inputs.spark)
    return holdout


def _count_correct(predicted: DataFrame) -> DataFrame:
    model_metrics = (
        {
            "model_name": name,
            "n_test": F.count("*"),
            "n_tipped": F.count_if(F.col("tip") == 1),
            "n_correct": F.count_if(F.col(name) == F.col("tip")),
        }
        for name in ("forest", "autoregression", "previous_tip")
    )
    counts = predicted.select(explode_records(model_metrics))
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def _write_in_template_order(rows: DataFrame, output: str) -> None:
    sorted_rows = rows.select("row_index", "order_id", "tip").orderBy("row_index")
    write_csv(sorted_rows, child(output, PREDICTIONS_FILE))
