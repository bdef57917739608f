"""Join tip labels and categories to orders, and split orders into train and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.operators.joins import sort_merge_join
from tipsight.sources.schemas import ORDERS, TIPS, require_columns

# Fallback tip rate when no history is available.
DEFAULT_TIP_RATE = 0.500111

HOLDOUT_SHARE = 0.2
SEED = 42

_HASH_RANGE = 1 << 30
_CATEGORY_COLUMNS = ("department_id", "department", "aisle_id", "aisle")


def with_tips(orders: DataFrame, tips: DataFrame) -> DataFrame:
    """Left join the `tip` label onto the orders, leaving it null for unlabelled orders."""
    return _join_tips(orders, tips, "left")


def labelled_orders(orders: DataFrame, tips: DataFrame) -> DataFrame:
    """Join the `tip` label onto the orders and return only the labelled ones."""
    return filter_labelled(_join_tips(orders, tips, "inner"))


def filter_labelled(orders_with_tips: DataFrame) -> DataFrame:
    """Return the orders whose existing `tip` column is not null."""
    return orders_with_tips.filter(F.col("tip").isNotNull())


def filter_dated(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null `order_date`."""
    return orders.filter(F.col("order_date").isNotNull())


def expand_orders_by_category(
    orders: DataFrame, lines: DataFrame, category_col: str
) -> DataFrame:
    """Return one row per order and distinct non-null `category_col` value in its lines."""
    if category_col in _CATEGORY_COLUMNS:
        # These columns have few values per order, and grouping also partitions by the join key.
        category_sets = lines.groupBy("order_id").agg(
            F.collect_set(category_col).alias(category_col)
        )
        return sort_merge_join(category_sets, orders, "order_id").withColumn(
            category_col, F.explode(category_col)
        )
    order_categories = lines.select("order_id", category_col).dropna().distinct()
    return sort_merge_join(order_categories, orders, "order_id")


def is_held_out(fraction: float = HOLDOUT_SHARE, seed: int = SEED) -> Column:
    """Flag a holdout sample by hashing `order_id`, independent of row order and partitioning."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(_HASH_RANGE))
    return hash_bucket < int(fraction * _HASH_RANGE)


def with_data_split(
    orders: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `subset`: `score` for unlabelled orders, and `train` or `test` for labelled ones."""
    subset = F.when(F.col("tip").isNull(), "score").when(
        is_held_out(fraction, seed), "test"
    )
    return orders.withColumn("subset", subset.otherwise("train"))


def predicted_tip(probability: Column | str) -> Column:
    """Return 1 if the tip probability exceeds 0.5, otherwise 0."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return (probability > 0.5).cast("int")


def _join_tips(orders: DataFrame, tips: DataFrame, how: str) -> DataFrame:
    require_columns(orders, ORDERS.columns, "the orders")
    require_columns(tips, TIPS.columns, "the tips")
    return orders.join(
        tips.select("order_id", F.col("tip").cast("int")), "order_id", how
    )
