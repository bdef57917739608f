"""Streaming inference for tip prediction requests."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.models.autoregression import TipImputer
from tipsight.models.logistic import LogisticModel
from tipsight.operators.joins import KeySet
from tipsight.operators.labels import predicted_tip, with_tips
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import SharedPath, Workspace, store
from tipsight.streaming.runner import TriggerConfig, RunningStream, append_per_batch

_PREDICTION_SCHEMA = "row_index bigint, order_id bigint, tip_proba double, tip int"


def score_requests(
    inputs: Inputs, output: str, pace: TriggerConfig = TriggerConfig(), lags: int = 2
) -> RunningStream:
    """Score each incoming template row and append the prediction to `scored_requests`.

    Labelled and unknown orders get null predictions. The autoregressive model is trained on the
    first run and saved with the unlabelled orders' features, so restarts give the same predictions.
    """
    requests_df = inputs.stream("template", pace.files_per_batch)
    model, features_df = _load_or_train(
        inputs, SharedPath(inputs.spark, output) / "scorer", lags
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        batch_features_df = KeySet.of(batch_df, "order_id").rows_in(features_df)
        return batch_df.join(batch_features_df, "order_id", "left").select(
            "row_index",
            "order_id",
            model.probability().alias("tip_proba"),
            predicted_tip(model.probability()).alias("tip"),
        )

    return append_per_batch(
        requests_df, score_batch, _PREDICTION_SCHEMA, output, "scored_requests", pace
    )


def _load_or_train(
    inputs: Inputs, folder: SharedPath, lags: int
) -> tuple[LogisticModel, DataFrame]:
    """Load the saved model and features, or train the model and save both.

    The model file is written last, so its presence indicates that the feature table is complete.
    """
    model_path = folder / "model.json"
    features_path = folder / "open_orders"
    if model_json := model_path.read_note():
        return LogisticModel(**json.loads(model_json)), inputs.spark.read.parquet(
            features_path.uri
        )
    with Workspace(inputs.spark) as workspace:
        order_tips_df = workspace.materialize(with_tips(inputs.orders, inputs.tips))
        imputer = TipImputer.train(order_tips_df, lags)
        unlabelled_df = imputer.with_features(order_tips_df).filter(
            F.col("tip").isNull()
        )
        sorted_features_df = unlabelled_df.select(
            "order_id", *imputer.model.weights
        ).orderBy("order_id")
        features_df = store(sorted_features_df, features_path.uri)
    model_path.write_note(json.dumps(asdict(imputer.model)))
    return imputer.model, features_df
