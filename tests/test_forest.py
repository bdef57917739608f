from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import load_sorted_orders
from tests.support import read_saved_csv, collect_sorted_rows, run_sql, settings
from tipsight import InputError, Inputs, NotEnoughData
from tipsight.models.forest import ForestModel, ForestSettings
from tipsight.operators.feature_table import build_feature_table
from tipsight.operators.labels import with_data_split, with_tips
from tipsight.plans import prediction
from tipsight.plans.chosen_features import train_and_save_forest
from tipsight.plans.features import FEATURES_FILE
from tipsight.plans.full_run import run_everything
from tipsight.queries import models
from tipsight.queries.features import FEATURE_TABLE_JOB_SQL

# A small forest is enough to test job inputs and outputs; accuracy tests use the full forest.
SMALL_FOREST_SETTINGS = ForestSettings(trees=5, depth=4)


@pytest.fixture(scope="module")
def features(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    return build_feature_table(inputs.orders, inputs.lines, inputs.tips)


def load_unlabelled_template_rows(folder):
    sql = """FROM tip_template SEMI JOIN grocery_orders USING (order_id)
        ANTI JOIN (FROM order_tips WHERE tip IS NOT NULL) USING (order_id) ORDER BY row_index"""
    return run_sql(folder, sql).to_pandas()


def test_holdout_is_unbiased_deterministic_20_percent_split(spark, folder):
    split_df = models.holdout_split(spark, folder)
    orders = load_sorted_orders(folder).merge(split_df.drop("tip").toPandas())
    assert ((orders.subset == "score") == orders.tip.isna()).all()
    labelled = orders.dropna(subset="tip").sort_values("order_date")
    for segment in (
        labelled,
        labelled[labelled.tip == 1],
        labelled[: len(labelled) // 2],
    ):
        assert abs((segment.subset == "test").sum() - len(segment) / 5) <= 2 * np.sqrt(
            len(segment)
        )

    inputs = Inputs(spark, folder)
    repartitioned_df = with_data_split(
        with_tips(inputs.orders.repartition(5), inputs.tips)
    )
    assert collect_sorted_rows(
        repartitioned_df, *split_df.columns
    ) == collect_sorted_rows(split_df)


def test_forest_outperforms_best_single_feature_on_holdout(
    spark, medium_folder, job_log
):
    scores = models.forest_holdout_scores(spark, medium_folder).toPandas()
    table = (
        run_sql(medium_folder, FEATURE_TABLE_JOB_SQL).to_pandas().dropna(subset="tip")
    )
    assert sorted(scores.order_id) == sorted(table.order_id)
    assert scores.tip_proba.between(0, 1).all()
    assert (scores.predicted == (scores.tip_proba > 0.5)).all()

    test = scores[scores.is_test].merge(table)
    accuracy = np.mean(test.predicted == test.tip)
    assert accuracy > np.mean((test.user_product_tip_prob > 0.5) == test.tip)
    assert f"Holdout accuracy: {accuracy}" in job_log.text
    assert "row_name=macro" in job_log.text


@pytest.fixture(scope="module")
def many_orders(spark):
    """Enough orders to span several tasks; the label depends on feature x plus noise, but not on y."""
    orders = spark.range(30_000).toDF("order_id")
    random_columns = {
        name: F.pmod(F.xxhash64(F.lit(name), "order_id"), F.lit(100)) for name in "xyz"
    }
    return orders.withColumns(random_columns).selectExpr(
        "order_id", "x", "y", "int(2 * x + z > 150) AS tip"
    )


def test_training_is_independent_of_input_and_shuffle_partitions(spark, many_orders):
    forest_settings = replace(SMALL_FOREST_SETTINGS, feature_columns=("x", "y"))

    def train_and_score(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            forest = ForestModel.train(
                many_orders.repartition(num_partitions), forest_settings
            )
            return collect_sorted_rows(
                forest.score(many_orders), "order_id", "tip_proba"
            )

    baseline_scores = train_and_score(1)
    assert baseline_scores == train_and_score(7)
    assert all(probability is not None for _, probability in baseline_scores)


def test_forest_trained_on_sample_scores_all_orders_after_save_load(
    spark, many_orders, output, job_log
):
    sampled_settings = replace(
        SMALL_FOREST_SETTINGS, feature_columns=("x", "y"), max_training_rows=1000
    )
    trained_model = ForestModel.train(many_orders, sampled_settings)
    sample_size = int(re.search(r"fitted on (\d+) of 30000", job_log.text)[1])
    assert sample_size == pytest.approx(1000, rel=0.1)

    trained_model.save(output)
    loaded_model = ForestModel.load(spark, output)
    scores = loaded_model.score(many_orders)
    assert collect_sorted_rows(scores) == collect_sorted_rows(
        trained_model.score(many_orders)
    )
    assert scores.where("predicted = tip").count() > 0.8 * 30_000
    with pytest.raises(InputError, match=": y"):
        loaded_model.score(many_orders.drop("y"))


def test_forests_on_selected_feature_sets(spark, medium_folder, job_log):
    scores = models.chosen_features_forest_job(spark, medium_folder).toPandas()
    orders = load_sorted_orders(medium_folder)
    for lag in (1, 2):
        orders[f"lag{lag}"] = orders.groupby("user_id").tip.shift(lag).fillna(-1)
    scores_by_feature_set = dict(
        list(scores.merge(orders.drop(columns="tip")).groupby("feature_set"))
    )
    mean_positive_ranks = {}
    for name, rows in scores_by_feature_set.items():
        assert sorted(rows.order_id) == sorted(orders.order_id)
        assert rows.tip_proba.between(0, 1).all()
        test = rows[rows.is_test]
        training = rows[~rows.is_test].dropna(subset="tip")
        assert (
            np.mean(test.predicted == test.tip)
            >= np.mean((test.lag1 == 1) == test.tip) - 0.05
        )
        ranks = training.tip_proba.rank()
        mean_positive_ranks[name] = ranks[training.tip == 1].mean()
    assert mean_positive_ranks["leak_free"] > mean_positive_ranks["history"]
    assert (
        scores_by_feature_set["history"]
        .groupby(["lag1", "lag2"])
        .tip_proba.nunique()
        .max()
        == 1
    )
    assert job_log.text.count("row_name=macro") == 2


def test_accepts_supported_features_and_reports_unsupported_ones(
    spark, small_folder, output
):
    inputs = Inputs(spark, small_folder)
    feature_columns = (
        "tip_lag3",
        "prior_tip_rate",
        "user_product_tip_prob",
        "order_placed_dow",
    )
    scores = train_and_save_forest(
        inputs, output, replace(SMALL_FOREST_SETTINGS, feature_columns=feature_columns)
    )
    assert (
        ForestModel.load(spark, f"{output}/forest").feature_columns == feature_columns
    )
    saved = read_saved_csv(Path(output) / prediction.PREDICTIONS_FILE).sort_values(
        "order_id"
    )
    unlabelled_df = scores.where("tip IS NULL")
    np.testing.assert_array_equal(
        saved, collect_sorted_rows(unlabelled_df, "order_id", "predicted")
    )
    with pytest.raises(InputError, match="weather, tip$"):
        train_and_save_forest(
            inputs, output, ForestSettings(feature_columns=("weather", "tip"))
        )


def test_both_models_are_close_to_previous_tip_baseline_on_holdout(
    spark, medium_folder
):
    comparison = models.last_order_model_comparison(spark, medium_folder)
    results = {row.model_name: row for row in comparison.collect()}
    assert results["forest"].n_test >= 1000
    assert (
        min(row.accuracy for row in results.values())
        >= results["previous_tip"].accuracy - 0.1
    )


def test_template_includes_holdout_accuracy(spark, medium_folder, job_log):
    template = models.tip_prediction_job(spark, medium_folder)
    (accuracy,) = {row.holdout_accuracy for row in template.collect()}
    table = (
        run_sql(medium_folder, FEATURE_TABLE_JOB_SQL).to_pandas().dropna(subset="tip")
    )
    assert (
        np.mean((table.user_product_tip_prob > 0.5) == table.tip) - 0.05 <= accuracy < 1
    )
    assert f"Holdout accuracy: {accuracy}" in job_log.text


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(features, label):
    forest = ForestModel.train(
        features.where(F.col("tip") == label), SMALL_FOREST_SETTINGS
    )
    assert set(
        collect_sorted_rows(forest.score(features), "tip_proba", "predicted")
    ) == {(label, label)}


def test_rejects_feature_table_with_missing_column_or_no_labels(features):
    with pytest.raises(InputError, match="order_placed_hour"):
        prediction.train_and_evaluate(features.drop("order_placed_hour"))
    with pytest.raises(NotEnoughData):
        prediction.train_and_evaluate(features.where("tip IS NULL"))


def test_predict_template_keeps_all_rows_and_scores_unlabelled_orders(
    spark, awkward_folder, output, tiny_blocks
):
    result = prediction.predict_template(
        Inputs(spark, awkward_folder), output, SMALL_FOREST_SETTINGS
    )
    rows = result.toPandas().sort_values("row_index")
    assert list(rows.row_index) == list(range(401))
    assert list(rows.row_index[rows.scored]) == list(
        load_unlabelled_template_rows(awkward_folder).row_index
    )
    assert (rows.tip.notna() == rows.scored).all()
    saved = read_saved_csv(Path(output) / prediction.PREDICTIONS_FILE)
    np.testing.assert_array_equal(saved, rows[["row_index", "order_id", "tip"]])


def test_template_is_saved_when_no_orders_need_scoring(make_inputs, output, job_log):
    inputs = make_inputs(
        orders=[(n, n % 3, datetime(2024, 1, 1, n)) for n in range(20)],
        lines=[(0, 1, 1, "milk", 1, "dairy", 1, "chilled")],
        tips=[(n, n % 2 == 0) for n in range(20)],
        template=[(1, 3), (0, 77)],
    )
    prediction.predict_template(inputs, output, SMALL_FOREST_SETTINGS)
    saved = read_saved_csv(Path(output) / prediction.PREDICTIONS_FILE)
    np.testing.assert_array_equal(saved, [(0, 77, np.nan), (1, 3, np.nan)])
    assert "saved without predictions" in job_log.text


def test_submission_keeps_only_scored_template_rows(spark, small_folder, output):
    submission = prediction.submit_predictions(
        Inputs(spark, small_folder), output, SMALL_FOREST_SETTINGS
    )
    saved = read_saved_csv(Path(output) / prediction.PREDICTIONS_FILE)
    np.testing.assert_array_equal(saved, collect_sorted_rows(submission.predictions))
    np.testing.assert_array_equal(
        saved.drop(columns="tip"), load_unlabelled_template_rows(small_folder)
    )
    assert (
        submission.forecast.where("is_forecast AND tip_share IS NOT NULL").count()
        == 168
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, small_folder, tmp_path):
    rated_orders = load_sorted_orders(small_folder, "rated")
    rated_orders["previous"] = rated_orders.groupby("user_id").tip.shift()
    holdout = rated_orders.groupby("user_id").tail(1).dropna()
    inputs = Inputs(spark, small_folder)
    is_holdout = F.col("order_id").isin(holdout.order_id.tolist())
    flipped_tips_df = inputs.tips.withColumn("tip", (F.col("tip") == 1) != is_holdout)
    flipped_tips_df.write.parquet(str(tmp_path / "tips"))

    original_results, flipped_results = (
        prediction.compare_on_latest_orders(run_inputs, SMALL_FOREST_SETTINGS)
        .toPandas()
        .set_index("model_name")
        for run_inputs in (
            inputs,
            Inputs(spark, small_folder, tips=str(tmp_path / "tips")),
        )
    )
    n_correct = (holdout.tip == holdout.previous).sum()
    expected = [len(holdout), holdout.tip.sum(), n_correct, n_correct / len(holdout)]
    assert list(original_results.loc["previous_tip"]) == expected
    assert (
        list(original_results.n_correct + flipped_results.n_correct)
        == [len(holdout)] * 3
    )


def test_full_run_is_idempotent(spark, small_folder, output):
    first_counts, second_counts = (
        dict(
            run_everything(
                Inputs(spark, small_folder), output, forest=SMALL_FOREST_SETTINGS
            ).collect()
        )
        for _ in range(2)
    )
    assert first_counts == second_counts
    assert len(read_saved_csv(Path(output) / FEATURES_FILE)) == first_counts["orders"]
    assert (
        len(read_saved_csv(Path(output) / prediction.PREDICTIONS_FILE))
        == first_counts["predictions"]
    )
