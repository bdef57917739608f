"""Tests for the binned forest, used when the training set exceeds max_cached_rows."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.event_log import record_events
from tests.support import assert_same_table, collect_sorted_rows, run_sql, write_inputs
from tipsight import Inputs
from tipsight.models import binned_forest
from tipsight.models.binned_forest import BinnedForest, PoissonBootstrap
from tipsight.models.forest import ForestModel, ForestSettings
from tipsight.plans import prediction
from tipsight.plans.full_run import run_everything
from tipsight.queries.models import FULL_RUN_JOB_SQL

UNCACHED_SETTINGS = ForestSettings(trees=5, depth=3, max_cached_rows=0)
TWO_FEATURE_SETTINGS = replace(UNCACHED_SETTINGS, feature_columns=("x", "y"))
TIPS = np.random.default_rng(1).integers(2, size=600).tolist()


@pytest.fixture(scope="module")
def orders(spark):
    """Synthetic orders with four tip probabilities, split at x = 6 and y = 3."""
    ranges = {"x": 10, "y": 10, "z": 100}
    random_columns = {
        n: F.pmod(F.xxhash64(F.lit(n), "order_id"), F.lit(r)) for n, r in ranges.items()
    }
    return (
        spark.range(40_000)
        .toDF("order_id")
        .withColumns(random_columns)
        .withColumn(
            "chance", F.expr("if(x < 6, if(y < 3, 60, 10), if(y < 3, 40, 90)) / 100")
        )
        .withColumn("tip", F.expr("int(z / 100 < chance)"))
    )


def test_training_rows_are_unlimited_by_default():
    assert ForestSettings().max_training_rows is None


def test_recovers_true_probabilities_across_repartition_and_save_load(
    spark, orders, output
):
    forest = ForestModel.train(orders, TWO_FEATURE_SETTINGS)
    assert isinstance(forest.model, BinnedForest)
    assert len({tree.rate[0] for tree in forest.model.trees}) == 5
    assert ForestModel.train(orders.repartition(3), TWO_FEATURE_SETTINGS) == forest
    forest.save(output)
    assert ForestModel.load(spark, output) == forest
    actual, expected = zip(
        *collect_sorted_rows(
            forest.score(orders).select("tip_proba", "chance").distinct()
        )
    )
    np.testing.assert_allclose(actual, expected, atol=0.03)


def test_wide_tree_level_is_trained_in_multiple_passes(orders, monkeypatch):
    monkeypatch.setattr(binned_forest, "_COUNTS_PER_PASS", 1)
    for tree in ForestModel.train(
        orders, replace(TWO_FEATURE_SETTINGS, depth=2)
    ).model.trees:
        assert tree.depth == [0, 1, 1, 2, 2, 2, 2]
        assert tree.rate[3:] == pytest.approx([0.6, 0.1, 0.4, 0.9], abs=0.03)


@pytest.mark.parametrize("equal_orders", [1, 3, 16, 17, 1000])
def test_trees_draw_independent_poisson_weights(equal_orders):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 200_000)
    multipliers = rng.integers(2**64, size=2, dtype=np.uint64) | np.uint64(1)
    weights_a, weights_b = PoissonBootstrap().weights(
        keys, np.full(len(keys), equal_orders), multipliers
    )
    assert (weights_a.mean(), weights_a.var()) == pytest.approx(
        (equal_orders, equal_orders), rel=0.02
    )
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.01


@pytest.fixture(scope="module")
def habits_folder(tmp_path_factory):
    """Write 600 orders where only those with alcohol are tipped and the last 20 are unlabelled."""
    products = [
        (1, 1, "milk", 1, "dairy", 1, "chilled"),
        (2, 1, "ale", 2, "beer", 2, "alcohol"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("habits"),
        orders=[
            (n, n % 20, datetime(2024, 1, 1) + timedelta(minutes=n)) for n in range(600)
        ],
        lines=[(n, *products[TIPS[n]]) for n in range(600)],
        # Skip the first order: it has only default rates, so the forest cannot be expected to predict its tip.
        tips=[(n, TIPS[n] == 1) for n in range(1, 580)],
        template=list(enumerate(range(578, 600))),
    )


@pytest.fixture
def habits(spark, habits_folder, monkeypatch):
    """Inputs for habits_folder, with RandomForestClassifier removed so the cached training path fails."""
    monkeypatch.delattr("tipsight.models.forest.RandomForestClassifier")
    return Inputs(spark, habits_folder)


def test_full_run_works_without_caching(habits, habits_folder, output):
    counts = run_everything(habits, output, forest=UNCACHED_SETTINGS)
    assert_same_table(counts.toArrow(), run_sql(habits_folder, FULL_RUN_JOB_SQL))


def test_model_comparison_works_without_caching(habits):
    comparison = prediction.compare_on_latest_orders(habits, UNCACHED_SETTINGS)
    assert ("forest", 20, sum(TIPS[560:580]), 20, 1.0) in collect_sorted_rows(
        comparison
    )


def test_predict_template_works_without_caching(habits, output):
    template = prediction.predict_template(
        habits, output, ForestSettings(max_cached_rows=0)
    )
    expected = [(n, TIPS[n] if n >= 580 else None, 1.0) for n in range(578, 600)]
    assert (
        collect_sorted_rows(template, "order_id", "tip", "holdout_accuracy") == expected
    )


def test_submission_works_without_caching(habits, output):
    saved = prediction.submit_predictions(habits, output, UNCACHED_SETTINGS).predictions
    assert collect_sorted_rows(saved) == [
        (n - 578, n, TIPS[n]) for n in range(580, 600)
    ]


def test_holdout_scores_match_cached_forest(orders):
    labelled_df = orders.withColumn(
        "tip", F.expr("int(z < if(x < 6, 10, 60) + if(y < 3, 0, 30))")
    )

    def train_and_score(settings):
        run = prediction.train_and_evaluate(labelled_df, settings)
        return collect_sorted_rows(
            run.scores(), "order_id", "is_test", "predicted", "tip_proba"
        )

    cached_settings = replace(TWO_FEATURE_SETTINGS, max_cached_rows=40_000)
    np.testing.assert_allclose(
        train_and_score(TWO_FEATURE_SETTINGS),
        train_and_score(cached_settings),
        rtol=0,
        atol=0.02,
    )


def test_identical_feature_rows_are_aggregated_before_shuffle(spark, orders):
    with record_events(spark) as run:
        ForestModel.train(orders.coalesce(4), TWO_FEATURE_SETTINGS)
    assert 0 < run.shuffled_rows < 40_000 / 10


def read_stored_columns(folders):
    files = (file for folder in folders for file in folder.rglob("part-*.parquet"))
    return {name for file in files for name in pq.read_schema(file).names}


def test_model_comparison_retains_only_predictions(habits, shared_tables, monkeypatch):
    tables_before = shared_tables()
    stored_columns = set()
    count_correct = prediction._count_correct

    def spy_count_correct(predictions_df):
        stored_columns.update(read_stored_columns(shared_tables() - tables_before))
        return count_correct(predictions_df)

    monkeypatch.setattr(prediction, "_count_correct", spy_count_correct)
    prediction.compare_on_latest_orders(habits, UNCACHED_SETTINGS)
    assert {"forest", "autoregression"} <= stored_columns
    assert "user_id" not in stored_columns


def test_feature_table_shuffles_are_cleaned_up(spark, habits):
    def get_shuffle_ids():
        statuses = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .mapOutputTracker()
            .shuffleStatuses()
        )
        return set(statuses.keys().mkString(" ").split())

    ids_before = get_shuffle_ids()
    deadline = time.monotonic() + 20
    prediction.build_feature_table(habits.orders, habits.lines, habits.tips)
    # Python may not have garbage-collected the median's two histograms yet; each uses two shuffles.
    while len(get_shuffle_ids() - ids_before) > 4 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(get_shuffle_ids() - ids_before) <= 4


def test_predict_template_retains_only_template_table(habits, output, shared_tables):
    tables_before = shared_tables()
    template = prediction.predict_template(habits, output, UNCACHED_SETTINGS)
    assert read_stored_columns(shared_tables() - tables_before) == {
        "row_index",
        "order_id",
        "tip",
    }
    assert template.filter("scored").count() == 20


def test_submission_cleans_up_feature_and_score_tables(habits, output, shared_tables):
    tables_before = shared_tables()
    submission = prediction.submit_predictions(habits, output, UNCACHED_SETTINGS)
    assert not read_stored_columns(shared_tables() - tables_before) & {
        "user_id",
        "tip_proba",
    }
    assert submission.predictions.count() == 20


@pytest.mark.parametrize("depth", [0, 3, 8, 11])
def test_batch_leaf_lookup_matches_row_by_row_traversal(depth):
    rng, tree, level = np.random.default_rng(depth), binned_forest.Tree.leaf(), [0]
    for _ in range(depth):
        splits = [(node, rng.integers(5), 2 * rng.integers(31) + 1) for node in level]
        level = [child for split in splits for child in tree.split(*split, (0, 1))]
        level = level[:2] + [node for node in level[2:] if rng.random() < 0.9]
    binned_rows = rng.integers(64, size=(1001, 5), dtype=np.uint8)

    def find_leaf(row, node=0):
        while tree.left[node] != node:
            node = tree.left[node] + int(row[tree.feature[node]] > tree.limit[node])
        return node

    batch = binned_forest._Batch(pa.array([row.tobytes() for row in binned_rows]), 5)
    router = binned_forest._Router(tree)
    row_indices = np.arange(0, 1001, 2)
    assert router.steps == max(depth - 8, 0)
    leaves = router.look_up(np.arange(len(tree.left)), batch, row_indices)
    assert leaves.tolist() == [find_leaf(row) for row in binned_rows[row_indices]]
