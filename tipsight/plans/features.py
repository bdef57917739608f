"""Build, validate and save the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.errors import CheckFailed
from tipsight.operators.feature_table import FEATURE_TABLE_COLUMNS, build_feature_table
from tipsight.operators.labels import DEFAULT_TIP_RATE
from tipsight.operators.point_in_time import point_in_time_features
from tipsight.plans.checks import validate_inputs, warn_of_orphan_lines
from tipsight.sources.csv_files import write_csv
from tipsight.sources.inputs import Inputs
from tipsight.sources.schemas import require_columns
from tipsight.sources.storage import Materialiser, Workspace, child, materialize, store

FEATURES_FILE = "features.csv"
POINT_IN_TIME_TABLE = "point_in_time_features"


def build_features(
    inputs: Inputs, output: str, default_rate: float = DEFAULT_TIP_RATE
) -> DataFrame:
    """Build the feature table and save it as `features.csv`.

    An existing file is overwritten only if the new table has all required columns and one row
    per order.
    """
    return build_features_with_storage(inputs, output, materialize, default_rate)


def build_features_with_storage(
    inputs: Inputs,
    output: str,
    materialiser: Materialiser,
    default_rate: float = DEFAULT_TIP_RATE,
) -> DataFrame:
    """Like `build_features`, but persist the table with the given `materialiser`."""
    input_counts = validate_inputs(inputs)
    features = build_feature_table(
        inputs.orders,
        inputs.lines,
        inputs.tips,
        default_rate=default_rate,
        keep=materialiser,
    )

    require_columns(features, FEATURE_TABLE_COLUMNS, "the feature table")
    n_rows, n_matched_lines = features.agg(
        F.count("*"), F.sum("order_product_count")
    ).first()
    if n_rows != input_counts["orders"]:
        raise CheckFailed(
            f"The feature table has {n_rows} rows for {input_counts['orders']} orders"
        )
    warn_of_orphan_lines(input_counts["lines"] - (n_matched_lines or 0))

    write_csv(features, child(output, FEATURES_FILE), n_rows)
    return features


def build_point_in_time_features(inputs: Inputs, output: str) -> DataFrame:
    """Build user features from the history before each order and save `point_in_time_features`.

    An existing table is overwritten only if the new one has one row per order.
    """
    n_orders = validate_inputs(inputs)["orders"]
    with Workspace(inputs.spark) as work:
        features = point_in_time_features(
            inputs.orders, inputs.lines, inputs.tips, work
        )
        if (n_rows := features.count()) != n_orders:
            raise CheckFailed(
                f"The point-in-time features have {n_rows} rows for {n_orders} orders"
            )
        return store(features, child(output, POINT_IN_TIME_TABLE))
