"""Autocorrelation (ACF and PACF) of the tip sequence, and autoregressive order selection.

Labelled orders are sorted by user and time. By default they are pooled across users into one
sequence per series; `autocorrelation_within_user` only counts pairs of orders from the same user.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.operators.blocks import BlockPartitioner, build_range_blocks
from tipsight.operators.labels import (
    labelled_orders,
    expand_orders_by_category,
    filter_labelled,
)
from tipsight.operators.per_series import apply_per_series
from tipsight.operators.sequences import with_lags
from tipsight.operators.tip_history import (
    TIME_ORDER,
    lag_names,
    build_user_blocks,
    with_previous_tips,
)

MAX_LAG = 30
MIN_TIPS = 12
# Critical value of the standard normal distribution for a two-sided test at the 5% level.
SIGNIFICANCE_Z = 1.96

_POOLED_SORT_ORDER = ("user_id", *TIME_ORDER)


def max_usable_lag(n_tips: Column, max_lag: int = MAX_LAG) -> Column:
    """Return the largest lag that a sequence of this length supports, or null if too short."""
    lag_limit = F.least(F.floor(n_tips / 2), F.lit(max_lag))
    return F.when(n_tips >= MIN_TIPS, lag_limit).cast("int")


def pooled_autocorrelation(
    orders: DataFrame, tips: DataFrame, max_lag: int = MAX_LAG
) -> DataFrame:
    """Return `n_tips`, `n_pairs` and `acf` per `lag_no`, treating all tips as one sequence."""
    return _compute_pooled_acf(
        labelled_orders(orders, tips),
        build_range_blocks(orders, _POOLED_SORT_ORDER),
        [],
        max_lag,
    )


def pooled_autocorrelation_from_tipped(
    tipped_orders: DataFrame, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute `pooled_autocorrelation` for materialised orders that already have a `tip` column."""
    blocks = build_range_blocks(tipped_orders, _POOLED_SORT_ORDER)
    return _compute_pooled_acf(filter_labelled(tipped_orders), blocks, [], max_lag)


def autocorrelation_by_category(
    orders: DataFrame,
    lines: DataFrame,
    tips: DataFrame,
    category: str,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Compute the pooled autocorrelation for each value of the order line column `category`."""
    blocks = build_range_blocks(orders, _POOLED_SORT_ORDER)
    category_orders = expand_orders_by_category(
        blocks.assign(labelled_orders(orders, tips)), lines, category
    )
    return _compute_pooled_acf(category_orders, blocks, [category], max_lag)


def autocorrelation_within_user(
    orders: DataFrame, tips: DataFrame, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation over same-user order pairs, centred on the overall mean."""
    labelled = labelled_orders(orders, tips)
    lagged = with_previous_tips(labelled, lag_names(max_lag), build_user_blocks(orders))
    return _compute_acf(lagged, [], max_lag)


def with_partial_autocorrelation(
    correlations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `acf`, `pacf`, `significant` and `ar_order` for each lag >= 1 of a pooled ACF.

    `ar_order` is the largest significant lag, or 1 if there is none. Constant series are dropped.
    """
    output_schema = {
        "lag_no": "int",
        "acf": "double",
        "pacf": "double",
        "significant": "boolean",
        "ar_order": "int",
    }
    return apply_per_series(
        correlations.dropna(subset="acf"), keys, _solve_yule_walker, output_schema
    )


def _compute_pooled_acf(
    labelled: DataFrame, blocks: BlockPartitioner, keys: Sequence[str], max_lag: int
) -> DataFrame:
    lag_columns = lag_names(max_lag)
    lagged = with_lags(
        labelled, "tip", lag_columns, keys=keys, order=_POOLED_SORT_ORDER, blocks=blocks
    )
    return _compute_acf(lagged, keys, max_lag)


def _compute_acf(lagged: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute the ACF in one pass from exact integer sums per lag, mean-centring afterwards."""
    sums_per_lag = [
        F.expr(
            f"struct(count({lag_column}) AS n_pairs, sum(tip * {lag_column}) AS products, "
            f"sum(tip + {lag_column}) AS members)"
        )
        for lag_column in ["tip", *lag_names(max_lag)]
    ]
    totals = lagged.groupBy(*keys).agg(
        F.count("tip").alias("n_tips"),
        F.avg("tip").alias("mean"),
        F.array(*sums_per_lag).alias("sums"),
    )
    per_lag = totals.select(
        *keys, "n_tips", "mean", F.posexplode("sums").alias("lag_no", "sums")
    )

    n_tips = F.col("n_tips")
    mean = F.col("mean")
    sums = F.col("sums")
    centred_products = sums.products - mean * sums.members + sums.n_pairs * mean * mean
    sum_of_squares = n_tips * mean * (1 - mean)
    covariance = F.when(F.col("lag_no") == 0, sum_of_squares).otherwise(
        F.coalesce(centred_products, F.lit(0.0))
    )
    return per_lag.where(F.col("lag_no") <= max_usable_lag(n_tips, max_lag)).select(
        *keys,
        "n_tips",
        "lag_no",
        "sums.n_pairs",
        F.try_divide(covariance, sum_of_squares).alias("acf"),
    )


def _solve_yule_walker(lags: pd.DataFrame) -> pd.DataFrame:
    """Compute the PACF by solving the Yule-Walker equations for each AR order.

    Orders are solved independently because a recursion cannot continue past a singular system.
    """
    lags = lags.sort_values("lag_no")
    covariances = (lags.acf * lags.n_tips / lags.n_pairs).to_numpy()

    def compute_pacf(order: int) -> float:
        matrix = covariances[np.abs(np.subtract.outer(range(order), range(order)))]
        if np.linalg.matrix_rank(matrix, tol=1e-12) < order:
            return np.nan
        return np.linalg.solve(matrix, covariances[1 : order + 1])[-1]

    lags = lags.iloc[1:]
    pacf = lags.lag_no.map(compute_pacf)
    significant = pacf.abs() > SIGNIFICANCE_Z / np.sqrt(lags.n_tips)
    return lags[["lag_no", "acf"]].assign(
        pacf=pacf,
        significant=significant,
        ar_order=max(lags.lag_no[significant], default=1),
    )
