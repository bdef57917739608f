"""Training and scoring queries for the random forest and autoregressive (AR) models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.concurrency import run_concurrently
from tipsight.models.autoregression import fit_two_lag_models_by_category
from tipsight.models.forest import ForestSettings
from tipsight.operators.feature_table import build_feature_table
from tipsight.operators.labels import with_data_split, with_tips
from tipsight.plans import autoregression, chosen_features, prediction
from tipsight.plans.full_run import run_everything
from tipsight.queries.sql_parts import NORMALISED_TABLES_CTES
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import child, create_scratch_folder


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each order to the scoring, training or holdout set."""
    inputs = Inputs(spark, folder)
    return with_data_split(with_tips(inputs.orders, inputs.tips)).select(
        "order_id", "tip", "subset"
    )


def forest_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the random forest and return its probabilities for the training and holdout sets."""
    inputs = Inputs(spark, folder)
    features = build_feature_table(inputs.orders, inputs.lines, inputs.tips)
    return prediction.train_and_evaluate(features).scores()


def tip_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the random forest pipeline on raw inputs and return the full template with predictions."""
    return prediction.predict_template(
        Inputs(spark, folder), create_scratch_folder(spark, "prediction")
    )


def tip_submission_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return only template rows with a prediction; also save next week's forecast."""
    output_folder = create_scratch_folder(spark, "submission")
    return prediction.submit_predictions(
        Inputs(spark, folder), output_folder
    ).predictions


def chosen_features_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save two random forests, and score every order with each.

    One uses the previous two tips; the other uses features free of target leakage.
    """
    inputs = Inputs(spark, folder)
    output_folder = create_scratch_folder(spark, "forests")

    def train_and_score(feature_set: str, columns: tuple[str, ...]) -> DataFrame:
        settings = ForestSettings(feature_columns=columns)
        scored = chosen_features.train_and_save_forest(
            inputs, child(output_folder, feature_set), settings
        )
        return scored.select(F.lit(feature_set).alias("feature_set"), "*")

    history_scores, leak_free_scores = run_concurrently(
        spark,
        lambda: train_and_score("history", chosen_features.HISTORY_FEATURES),
        lambda: train_and_score("leak_free", chosen_features.LEAK_FREE_FEATURES),
    )
    return history_scores.unionByName(leak_free_scores)


def last_order_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare random forest, AR and naive baseline models, holding out each user's latest label."""
    return prediction.compare_on_latest_orders(Inputs(spark, folder))


def ar_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare AR(1) and AR(2) models to check whether a second lag improves predictions."""
    return autoregression.compare_ar1_and_ar2(Inputs(spark, folder))


def ar_auto_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate an AR model whose lag order is selected by partial autocorrelation."""
    return autoregression.fit_auto_order_model(Inputs(spark, folder)).quality


def ar_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the auto-order AR model with day-of-week and hour features added."""
    return autoregression.fit_auto_order_model(
        Inputs(spark, folder), with_calendar=True
    ).quality


def fill_missing_tips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders, with missing tips imputed from each user's prior tips."""
    return autoregression.impute_missing_tips(
        Inputs(spark, folder), create_scratch_folder(spark, "filled")
    )


def aisle_ar_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an AR(2) model per aisle to show where prior tips are most predictive."""
    inputs = Inputs(spark, folder)
    return fit_two_lag_models_by_category(
        inputs.orders, inputs.lines, inputs.tips, "aisle_id"
    )


def full_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load, feature, prediction and forecast stages and return each output's row count."""
    return run_everything(
        Inputs(spark, folder), create_scratch_folder(spark, "full-run")
    )


FULL_RUN_JOB_SQL = f"""
WITH {NORMALISED_TABLES_CTES},
busy_hours AS (
    SELECT date_trunc('hour', order_date) AS ts FROM tipped GROUP BY ts HAVING count(*) >= 30
)
SELECT table_name AS output_name, row_count FROM table_sizes
UNION ALL SELECT 'features', count(*) FROM tipped
UNION ALL SELECT 'predictions', count(*) FROM tipped WHERE tip IS NULL
UNION ALL SELECT 'forecast', date_diff('hour', min(ts), max(ts)) + 1 + 168 FROM busy_hours
"""
