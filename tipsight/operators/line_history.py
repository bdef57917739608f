"""Historical tip rates by department, aisle and user-product pair.

A line's rate is the mean tip of all earlier lines with the same department, aisle, or user and
product. Unlabelled orders count as untipped. Lines within an order are processed sequentially, so
later lines include their own order's tip. This target leakage inflates the metrics of a model
trained on these rates. `compute_prior_order_rates` is the leakage-free variant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.concurrency import run_concurrently
from tipsight.functions.calendar import epoch_micros
from tipsight.operators.basket_sequences import BasketEntries, with_item_history
from tipsight.operators.baskets import ALCOHOL
from tipsight.operators.blocks import (
    BLOCK_ID,
    BlockPartitioner,
    BlockSample,
    build_tie_aware_blocks,
)
from tipsight.operators.earlier_baskets import compute_mean_prior_rates
from tipsight.operators.joins import broadcast_if_small, sort_merge_join, look_up
from tipsight.operators.labels import DEFAULT_TIP_RATE, with_tips
from tipsight.operators.tip_history import TIME_ORDER
from tipsight.sources.storage import Materialiser, Workspace, materialize

PRIOR_RATES = {"department": "prior_dept_tip_rate", "aisle": "prior_aisle_tip_rate"}

# Bit layout of the `shelf` category code, from the least significant bit: aisle index (32 bits),
# alcohol flag (1 bit), department index.
_ALCOHOL_BIT = 1 << 32
_AISLE_MASK = _ALCOHOL_BIT - 1


@dataclass(frozen=True)
class LineBlocks:
    """Partitioners that balance lines by time range, within hot users and within large orders."""

    by_time: BlockPartitioner
    by_user: BlockPartitioner
    by_order: BlockPartitioner

    @classmethod
    def of(cls, orders: DataFrame, lines: DataFrame) -> LineBlocks:
        """Build all three partitioners from a single count and sample of the lines."""
        with Workspace(lines.sparkSession) as work:
            sample = BlockSample.of(lines.select("order_id")).stored(work)
            sample_with_orders = sample.of_parents(orders, "order_id").stored(work)
            return cls(
                *run_concurrently(
                    lines.sparkSession,
                    lambda: sample_with_orders.ranges(TIME_ORDER),
                    lambda: sample_with_orders.hot_keys("user_id", TIME_ORDER),
                    lambda: sample.hot_keys("order_id"),
                )
            )


def with_category_code(
    lines: DataFrame,
    alcohol_department: str = ALCOHOL,
    keep: Materialiser = materialize,
) -> DataFrame:
    """Add `shelf`, a bit-packed code for each line's department, alcohol flag and aisle."""

    def encode_category(column: str) -> Column:
        rank = F.dense_rank().over(Window.orderBy(column))
        return F.when(F.col(column).isNotNull(), rank).otherwise(0).cast("bigint")

    category_cols = ["department", "aisle"]
    is_alcohol = F.col("department").eqNullSafe(alcohol_department).cast("bigint")
    category_code = (
        2 * encode_category("department") + is_alcohol
    ) * _ALCOHOL_BIT + encode_category("aisle")
    code_lookup = keep(
        lines.select(category_cols).distinct().withColumn("shelf", category_code)
    )
    return look_up(lines, broadcast_if_small(code_lookup), category_cols)


def compute_category_tip_rates(
    baskets: DataFrame, blocks: LineBlocks, default_rate: float = DEFAULT_TIP_RATE
) -> DataFrame:
    """Compute the mean department and aisle tip rates for each non-empty order.

    `baskets` must be materialized `build_order_baskets` output with each order's `tip` and each
    line's `shelf` code. The same pass counts lines, alcohol lines, departments and aisles.
    """

    def summarise(
        departments: BasketEntries, aisles: BasketEntries
    ) -> list[np.ndarray]:
        is_alcohol = (departments.items.fill_null(0).to_numpy() & _ALCOHOL_BIT) > 0
        return [
            departments.mean_rate(default_rate),
            aisles.mean_rate(default_rate),
            departments.total(departments.size),
            departments.total(departments.size * is_alcohol),
            departments.distinct_items(),
            aisles.distinct_items(),
        ]

    return with_item_history(
        baskets,
        "shelf",
        summarise,
        "order_dept_tip_rate double, order_aisle_tip_rate double, "
        "n_lines bigint, n_alcohol bigint, n_departments bigint, n_aisles bigint",
        keys=[],
        blocks=blocks.by_time,
        stored=baskets,
        masks=(~_AISLE_MASK, _AISLE_MASK),
    )


def compute_product_tip_rates(
    baskets: DataFrame,
    blocks: LineBlocks,
    default_rate: float = DEFAULT_TIP_RATE,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Compute the mean user-product tip rate for each non-empty order.

    `baskets` must be `build_order_baskets` output with each order's `tip`, either materialized or
    derived from the materialized `stored` baskets. `n_rated` counts the lines included in the
    mean, and `n_new_products` counts first-time purchases.
    """

    def summarise(products: BasketEntries) -> list[np.ndarray]:
        is_new = products.lines == 0
        return [
            products.rated_lines(),
            products.mean_rate(default_rate),
            products.total(is_new),
        ]

    return with_item_history(
        baskets,
        "product_id",
        summarise,
        "n_rated bigint, user_product_tip_prob double, n_new_products bigint",
        keys=["user_id"],
        blocks=blocks.by_user,
        stored=baskets if stored is None else stored,
    )


def compute_prior_order_rates(
    orders: DataFrame,
    lines: DataFrame,
    tips: DataFrame,
    default_rate: float = DEFAULT_TIP_RATE,
    work: Workspace | None = None,
) -> DataFrame:
    """Compute each order's department and aisle tip rates from strictly earlier orders.

    Each earlier order counts once per category. The per-order category codes are read twice, so
    they are materialized to avoid recomputation when a workspace is provided.
    """
    encoded_lines = with_category_code(
        lines, keep=work.materialize if work else materialize
    )
    category_sets = encoded_lines.groupBy("order_id").agg(
        F.collect_set("shelf").alias("shelf")
    )
    timestamped = orders.withColumn("moment", epoch_micros(F.col("order_date")))
    blocks = build_tie_aware_blocks(timestamped, "moment", "order_id")
    orders_with_blocks = blocks.assign(
        with_tips(timestamped, tips).select("order_id", "moment", "tip")
    )
    codes_if_dated = F.when(F.col("moment").isNotNull(), F.col("shelf"))
    baskets = sort_merge_join(
        orders_with_blocks, category_sets, "order_id", "left"
    ).withColumn("shelf", codes_if_dated)
    if work:
        baskets = work.materialize(baskets)
    masks = {PRIOR_RATES["department"]: ~_AISLE_MASK, PRIOR_RATES["aisle"]: _AISLE_MASK}
    rates = compute_mean_prior_rates(baskets, "shelf", masks, blocks)
    return rates.withColumns(
        {name: F.coalesce(name, F.lit(default_rate)) for name in masks}
    )
