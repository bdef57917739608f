"""Random forest classifier trained on numeric order features."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.errors import InputError, NotEnoughData
from tipsight.models.binned_forest import BinnedForest
from tipsight.operators.feature_table import FEATURES, RATE_FEATURES
from tipsight.operators.labels import (
    DEFAULT_TIP_RATE,
    SEED,
    filter_labelled,
    predicted_tip,
)
from tipsight.reporting import log
from tipsight.sources.schemas import require_columns
from tipsight.sources.storage import SharedPath

# Each task emits statistics for every tree node, which costs about as much as scanning this many
# rows. Total time is therefore minimised with sqrt(row_count / _MIN_ROWS_PER_TASK) tasks.
_MIN_ROWS_PER_TASK = 3_000
_METADATA_FILE = "forest.json"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and numeric feature columns for the random forest.

    Each level of depth requires one pass over the training data. Datasets of up to
    `max_cached_rows` rows use MLlib, which caches per-row state for every tree. Larger ones use
    `BinnedForest`, which caches nothing. All orders are used unless `max_training_rows` is set, in
    which case they are downsampled to about that many by a seeded hash of `order_id`.
    """

    trees: int = 100
    depth: int = 10
    seed: int = SEED
    max_training_rows: int | None = None
    feature_columns: tuple[str, ...] = FEATURES
    max_cached_rows: int = 500_000


@dataclass(frozen=True)
class ForestModel:
    """A trained random forest and its feature columns."""

    model: RandomForestClassificationModel | BinnedForest
    feature_columns: tuple[str, ...]

    @classmethod
    def train(
        cls, features: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> ForestModel:
        """Train on the labelled rows of a materialised table.

        The model does not depend on the table's partitioning or row order.
        """
        feature_columns = tuple(settings.feature_columns)
        require_columns(
            features, ["order_id", *feature_columns, "tip"], "the feature table"
        )
        labelled, row_count = _prepare_training_rows(features, settings)
        rows = labelled.select(
            "order_id", _build_feature_array(feature_columns).alias("values"), "tip"
        )
        if row_count > settings.max_cached_rows:
            model = BinnedForest.fit(
                rows, row_count, settings.trees, settings.depth, settings.seed
            )
            return cls(model, feature_columns)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        # Bootstrap sampling depends on row position, so deterministic partitioning and sorting
        # keep training reproducible, even when a lost partition is recomputed.
        training = (
            rows.repartition(
                math.isqrt(row_count // _MIN_ROWS_PER_TASK) + 1, "order_id"
            )
            .sortWithinPartitions("order_id")
            .select(
                array_to_vector("values").alias("features"),
                F.col("tip").cast("double").alias("label", metadata=label_metadata),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.depth,
            seed=settings.seed,
            featureSubsetStrategy="sqrt",
            # Cache each row's node ID between levels to avoid traversing every tree again.
            cacheNodeIds=True,
        )
        return cls(
            classifier.fit(training).setRawPredictionCol("").setPredictionCol(""),
            feature_columns,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ForestModel:
        directory = SharedPath(spark, location)
        metadata = json.loads((directory / _METADATA_FILE).read_note() or "null")
        if metadata is None:
            raise InputError(f"No forest is stored in {location}")
        model_path = directory / metadata["model"]
        if metadata.get("binned"):
            model = BinnedForest.from_json(model_path.read_note())
        else:
            model = RandomForestClassificationModel.load(model_path.uri)
        return cls(model, tuple(metadata["feature_columns"]))

    def save(self, location: str) -> None:
        """Save the model and its feature columns.

        Any previously saved model stays active until the write completes.
        """
        directory = SharedPath(SparkSession.active(), location)
        model_name = f"model-{uuid.uuid4().hex}"
        metadata = {"model": model_name, "feature_columns": self.feature_columns}
        if isinstance(self.model, BinnedForest):
            (directory / model_name).write_note(self.model.to_json())
            metadata["binned"] = True
        else:
            self.model.save((directory / model_name).uri)
        (directory / _METADATA_FILE).write_note(json.dumps(metadata))

    def score(self, features: DataFrame) -> DataFrame:
        """Add the tip probability (`tip_proba`) and the predicted label (`predicted`)."""
        require_columns(features, self.feature_columns, "the feature table")
        feature_array = _build_feature_array(self.feature_columns)
        if isinstance(self.model, BinnedForest):
            with_probability = features.withColumn(
                "tip_proba", self.model.probability(feature_array)
            )
        else:
            scored = self.model.transform(
                features.withColumn("features", array_to_vector(feature_array))
            )
            with_probability = scored.select(
                *features.columns, vector_to_array("probability")[1].alias("tip_proba")
            )
        return with_probability.withColumn("predicted", predicted_tip("tip_proba"))


def _prepare_training_rows(
    features: DataFrame, settings: ForestSettings
) -> tuple[DataFrame, int]:
    rows = filter_labelled(features)
    row_count = rows.count()
    if (
        settings.max_training_rows is not None
        and row_count > settings.max_training_rows
    ):
        uniform_hash = (
            F.xxhash64(F.lit(settings.seed), F.lit("training"), "order_id") / 2.0**64
            + 0.5
        )
        rows = rows.filter(uniform_hash < settings.max_training_rows / row_count)
        total_count = row_count
        row_count = rows.count()
        log.info(
            "The forest is fitted on %d of %d labelled orders", row_count, total_count
        )
    if not row_count:
        raise NotEnoughData("There is no labelled order to train the forest on")
    return rows, row_count


def _build_feature_array(feature_columns: Sequence[str]) -> Column:
    """Build the feature array in single precision to mask rounding caused by summation order.

    Missing values in feature table columns are imputed with the default rate or 0. Other features
    use -1, so that a tree can distinguish an unknown previous tip from no tip.
    """

    def build_impute_expr(name: str) -> str:
        fill_value = (
            DEFAULT_TIP_RATE if name in RATE_FEATURES else 0 if name in FEATURES else -1
        )
        return f"float(nanvl(coalesce(double(`{name}`), {fill_value}), {fill_value}))"

    return F.expr(f"array({', '.join(map(build_impute_expr, feature_columns))})")
