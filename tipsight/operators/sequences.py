"""Lags and running totals over ordered sequences of any length.

Each operator uses a `BlockPartitioner` to split sequences into blocks. The state a block needs from
preceding blocks is aggregated separately and prepended as a few carry-over rows, so one window over
(keys, block) gives the same result as a window over the keys alone.

If the input already has a `BLOCK_ID` column, it is preserved, and the result can be grouped by the
keys and that column without another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tipsight.operators.blocks import BLOCK_ID, BlockPartitioner
from tipsight.operators.frames import alias_columns

# Zero for input rows and negative for carry-over rows, so that carry-over rows sort first.
_CARRIED = "_carried"


def with_lags(
    df: DataFrame,
    value: str,
    names: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockPartitioner,
) -> DataFrame:
    """Add `value` lagged by 1, 2, ... rows as the columns listed in `names`."""
    max_lag = len(names)

    def build_carry_rows(blocked_df: DataFrame) -> DataFrame:
        newest_first = F.sort_array(F.collect_list(F.struct("_recency", value)))[value]
        tails_df = (
            get_last_n_rows(
                blocked_df,
                max_lag,
                keys=[BLOCK_ID, *keys],
                order=order,
                recency="_recency",
            )
            .groupBy(BLOCK_ID, *keys)
            .agg(newest_first.alias("tail"))
        )
        # Blocks may be short but are never empty, so `max_lag` preceding blocks cover every lag.
        lookback_window = (
            Window.partitionBy(*keys).orderBy(BLOCK_ID).rowsBetween(-max_lag, -1)
        )
        preceding_values = F.flatten(
            F.reverse(F.collect_list("tail").over(lookback_window))
        )
        return (
            tails_df.withColumn("tail", F.slice(preceding_values, 1, max_lag))
            .select(*keys, BLOCK_ID, F.posexplode("tail").alias(_CARRIED, value))
            .withColumn(_CARRIED, -1 - F.col(_CARRIED))
        )

    window = _block_window(keys, order)
    lag_columns = {
        name: F.lag(value, lag).over(window) for lag, name in enumerate(names, 1)
    }
    return _apply_block_windows(df, lag_columns, keys, blocks, build_carry_rows)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockPartitioner,
) -> DataFrame:
    """Add the sum of each expression over all preceding rows, or 0 for a sequence's first row."""

    def build_carry_rows(blocked_df: DataFrame) -> DataFrame:
        block_totals_df = blocked_df.groupBy(*keys, BLOCK_ID).agg(
            *alias_columns(_window_sums(totals))
        )
        return _sum_preceding_blocks(block_totals_df, totals, keys)

    running_totals = _window_sums(
        totals, _preceding_rows_window(_block_window(keys, order))
    )
    return _apply_block_windows(
        df.withColumns(totals), running_totals, keys, blocks, build_carry_rows
    )


def with_running_totals_per_item(
    df: DataFrame,
    totals: Mapping[str, Column],
    item_columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: BlockPartitioner,
) -> DataFrame:
    """For each of `item_columns`, add sums over the preceding rows with the same item.

    The sums are named `<item>_<total>`, and `<item>_repeated` flags whether one of those rows ties
    with the current row in the sort order. The results are undefined where the item is null. All
    item columns share one shuffle.
    """

    def build_carry_rows(blocked_df: DataFrame) -> DataFrame:
        # A carry-over row for one item is null in the other item columns, so it cannot affect them.
        by_item = blocked_df.groupingSets(
            [[*keys, BLOCK_ID, item] for item in item_columns],
            *keys,
            BLOCK_ID,
            *item_columns,
        )
        return _sum_preceding_blocks(
            by_item.agg(*alias_columns(_window_sums(totals))),
            totals,
            [*keys, *item_columns],
        )

    window_columns = {}
    for item in item_columns:
        window = _block_window([item, *keys], order)
        running_totals = _window_sums(totals, _preceding_rows_window(window))
        window_columns |= {
            f"{item}_{name}": total for name, total in running_totals.items()
        }
        window_columns[f"{item}_repeated"] = F.row_number().over(
            window
        ) > F.rank().over(window)
    totals_df = _apply_block_windows(
        df.withColumns(totals), window_columns, keys, blocks, build_carry_rows
    )
    return totals_df.drop(*totals)


def with_strictly_prior_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    *,
    keys: Sequence[str],
    moment: str,
    blocks: BlockPartitioner,
) -> DataFrame:
    """Add sums over the rows with a strictly smaller integer `moment`, excluding ties.

    `blocks` must come from `build_tie_aware_blocks`.
    """

    def strictly_prior_window(*partition_columns: str) -> WindowSpec:
        window = Window.partitionBy(*partition_columns).orderBy(moment)
        return window.rangeBetween(Window.unboundedPreceding, -1)

    def build_carry_rows(blocked_df: DataFrame) -> DataFrame:
        aggregates = {
            moment: F.min(moment) - 1,
            _CARRIED: F.lit(-1),
            **_window_sums(totals),
        }
        block_totals_df = blocked_df.groupBy(*keys, BLOCK_ID).agg(
            *alias_columns(aggregates)
        )
        return block_totals_df.withColumns(
            _window_sums(totals, strictly_prior_window(*keys))
        )

    prior_totals = _window_sums(totals, strictly_prior_window(*keys, BLOCK_ID))
    return _apply_block_windows(
        df.withColumns(totals), prior_totals, keys, blocks, build_carry_rows
    )


def get_last_n_rows(
    df: DataFrame, n: int, *, keys: Sequence[str], order: Sequence[str], recency: str
) -> DataFrame:
    """Return the last `n` rows of each sequence, ranked in `recency` with 1 for the last row.

    Spark also applies the limit before the shuffle, so no task receives an entire long sequence.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_first, order))
    ranked_df = df.withColumn(recency, F.row_number().over(newest_first))
    return ranked_df.filter(F.col(recency) <= n)


def _apply_block_windows(
    df: DataFrame,
    window_columns: Mapping[str, Column],
    keys: Sequence[str],
    blocks: BlockPartitioner,
    build_carry_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add window columns, evaluated with temporary carry-over rows prepended to each block."""
    blocked_df = blocks.assign(df)
    combined_df = blocked_df.withColumn(_CARRIED, F.lit(0))
    if blocks.cuts:
        combined_df = combined_df.unionByName(
            build_carry_rows(blocked_df.filter(blocks.is_cut())),
            allowMissingColumns=True,
        )
    result_df = (
        blocks.distribute(combined_df, keys)
        .withColumns(window_columns)
        .filter(F.col(_CARRIED) == 0)
    )
    return result_df.drop(*{_CARRIED, BLOCK_ID}.difference(df.columns))


def _sum_preceding_blocks(
    block_totals_df: DataFrame, totals: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    window = _preceding_rows_window(Window.partitionBy(*keys).orderBy(BLOCK_ID))
    return block_totals_df.withColumns(
        {_CARRIED: F.lit(-1), **_window_sums(totals, window)}
    )


def _block_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, BLOCK_ID).orderBy(
        _CARRIED, *map(F.asc_nulls_last, order)
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _window_sums(
    names: Iterable[str], window: WindowSpec | None = None
) -> dict[str, Column]:
    if window is None:
        return {name: F.sum(name) for name in names}
    return {name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in names}
