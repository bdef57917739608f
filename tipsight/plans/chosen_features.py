"""Train and persist random forest models on a configurable feature set."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.errors import InputError, NotEnoughData
from tipsight.models.forest import ForestModel, ForestSettings
from tipsight.operators.baskets import basket_features, calendar_feature_columns
from tipsight.operators.feature_table import FEATURES, build_feature_table
from tipsight.operators.joins import sort_merge_join
from tipsight.operators.labels import labelled_orders, with_data_split, with_tips
from tipsight.operators.line_history import PRIOR_RATES, compute_prior_order_rates
from tipsight.operators.point_in_time import (
    PRIOR_FEATURE_DEFAULTS,
    point_in_time_features,
)
from tipsight.operators.tip_history import tip_lags
from tipsight.plans.prediction import PREDICTIONS_FILE, report_holdout, score_subsets
from tipsight.sources.csv_files import write_csv
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import Workspace, child, store

FOREST_FOLDER = "forest"
SCORES_TABLE = "scores"

HISTORY_FEATURES = ("tip_lag1", "tip_lag2")
# Features with no target leakage from the current order or any later order.
LEAK_FREE_FEATURES = (
    *HISTORY_FEATURES,
    *PRIOR_RATES.values(),
    "order_has_alcohol",
    "order_product_count",
    "order_placed_hour",
    "order_is_weekend",
)

_LAG = re.compile(r"tip_lag([1-9]\d*)")


def train_and_save_forest(
    inputs: Inputs,
    output: str,
    forest: ForestSettings = ForestSettings(feature_columns=LEAK_FREE_FEATURES),
) -> DataFrame:
    """Train a random forest on the selected features, save it, and reload it to score all orders.

    Writes the model to `forest`, all scores to `scores`, and the predicted tips for unlabelled
    orders to `predictions.csv`.
    """
    if labelled_orders(inputs.orders, inputs.tips).isEmpty():
        raise NotEnoughData("There is no labelled order to train the forest on")
    model_path = child(output, FOREST_FOLDER)
    subset = F.col("subset")
    with Workspace(inputs.spark) as work:
        features = build_order_features(inputs, forest.feature_columns, work)
        features = with_data_split(work.materialize(features), seed=forest.seed)
        ForestModel.train(features.filter(subset == "train"), forest).save(model_path)
        scored = score_subsets(ForestModel.load(inputs.spark, model_path), features)
        scores = store(scored, child(output, SCORES_TABLE))

    report_holdout(scores, f"Holdout of {', '.join(forest.feature_columns)}")
    predictions = scores.filter(subset == "score").select(
        "order_id", F.col("predicted").alias("tip")
    )
    write_csv(predictions, child(output, PREDICTIONS_FILE))
    is_test = (subset == "test").alias("is_test")
    return scores.select("order_id", "tip", is_test, "tip_proba", "predicted")


def build_order_features(
    inputs: Inputs, feature_names: Sequence[str], work: Workspace
) -> DataFrame:
    """Return every order with its `tip` and the requested features.

    Only the required feature groups are computed. Supported features are the feature table
    columns, tip lags (`tip_lag1`, `tip_lag2`, ...), the two prior tip rates for an order's product
    categories, and the user's point-in-time features.
    """
    lags = {
        name: int(match[1]) for name in feature_names if (match := _LAG.fullmatch(name))
    }
    supported = {*FEATURES, *lags, *PRIOR_RATES.values(), *PRIOR_FEATURE_DEFAULTS}
    if unknown := [name for name in feature_names if name not in supported]:
        raise InputError(f"Unknown features: {', '.join(unknown)}")

    orders, tips = inputs.orders, inputs.tips
    df = tip_lags(orders, tips, max(lags.values())) if lags else with_tips(orders, tips)
    df = df.withColumns(calendar_feature_columns())
    if missing := set(feature_names).difference(df.columns):
        lines = inputs.lines
        feature_groups = [basket_features(orders, lines)]
        if missing.intersection(FEATURES).difference(feature_groups[0].columns):
            feature_groups = [
                build_feature_table(orders, lines, tips, keep=work.materialize)
            ]
        if missing.intersection(PRIOR_RATES.values()):
            feature_groups.append(
                compute_prior_order_rates(orders, lines, tips, work=work)
            )
        if missing.intersection(PRIOR_FEATURE_DEFAULTS):
            feature_groups.append(point_in_time_features(orders, lines, tips, work))
        for group in feature_groups:
            if columns := [name for name in group.columns if name in missing]:
                df = sort_merge_join(
                    df, group.select("order_id", *columns), "order_id", "left"
                )
    return df.select("order_id", *dict.fromkeys(feature_names), "tip")
