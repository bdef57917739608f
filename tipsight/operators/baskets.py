"""Order-level basket and calendar features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.functions.calendar import (
    HOURS_PER_DAY,
    MONTHS_PER_YEAR,
    cyclical_encoding,
    is_weekend,
)
from tipsight.operators.frames import alias_columns
from tipsight.operators.joins import sort_merge_join

# Department with dedicated features. The name must match exactly.
ALCOHOL = "alcohol"


def basket_feature_columns(
    n_lines: Column, n_alcohol: Column, n_departments: Column, n_aisles: Column
) -> dict[str, Column]:
    """Build basket features from an order's line counts and distinct department/aisle counts."""
    return {
        "order_has_alcohol": F.when(n_alcohol > 0, 1).otherwise(0),
        "order_product_count": n_lines,
        "order_unique_dept_count": n_departments,
        "order_unique_aisle_count": n_aisles,
        "order_unique_dept_ratio": n_departments / n_lines,
        "order_unique_aisle_ratio": n_aisles / n_lines,
    }


def summarise_baskets(lines: DataFrame, alcohol_department: str = ALCOHOL) -> DataFrame:
    """Aggregate basket features per `order_id` from batch or streaming `lines`.

    `collect_set` needs one shuffle, whereas two distinct counts would triple the rows and need two.
    The sets are merged map-side and are bounded by the catalogue's department and aisle counts.
    """
    features = basket_feature_columns(
        n_lines=F.count("*"),
        n_alcohol=F.count_if(F.col("department") == alcohol_department),
        n_departments=F.size(F.collect_set("department")).cast("bigint"),
        n_aisles=F.size(F.collect_set("aisle")).cast("bigint"),
    )
    return lines.groupBy("order_id").agg(*alias_columns(features))


def basket_features(
    orders: DataFrame, lines: DataFrame, alcohol_department: str = ALCOHOL
) -> DataFrame:
    """Return the basket features for every order.

    Orders without lines get 0 for `order_has_alcohol` and null for the other features.
    """
    baskets = summarise_baskets(lines, alcohol_department)
    joined = sort_merge_join(orders.select("order_id"), baskets, "order_id", "left")
    return joined.fillna({"order_has_alcohol": 0})


def calendar_feature_columns(timestamp_column: str = "order_date") -> dict[str, Column]:
    """Build an order's calendar features, which are all null if its timestamp is null."""
    return {
        "order_placed_hour": F.hour(timestamp_column),
        "order_placed_dow": F.weekday(timestamp_column),
        "order_is_weekend": is_weekend(timestamp_column).cast("int"),
        **cyclical_encoding(
            "order_placed_hour", F.hour(timestamp_column), HOURS_PER_DAY
        ),
        **cyclical_encoding(
            "order_placed_season", F.month(timestamp_column), MONTHS_PER_YEAR
        ),
    }
