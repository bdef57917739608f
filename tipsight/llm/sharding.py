"""Uniform shuffle into exactly sized shards using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each source block to each target block
are jointly hypergeometric. It is therefore enough to sample those counts, permute each source
block, route its rows in runs of the sampled lengths, and permute each target block (Gustedt,
"Efficient sampling of random permutations", 2008). No global sort or rank is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.llm.columns import (
    let,
    make_struct,
    row_hash,
    unused_column_name,
    uniform_hash,
)
from tipsight.session import get_shuffle_partitions
from tipsight.sources.storage import Workspace, materialize

MIN_SOURCE_BLOCKS = 256

_COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class ShardLayout:
    """Layout of shards that differ by at most one row and have the same number of target blocks."""

    rows: int
    shards: int
    block_rows: int

    @property
    def blocks_per_shard(self) -> int:
        return max(1, -(-self.rows // (self.shards * self.block_rows)))

    @property
    def blocks(self) -> int:
        return self.shards * self.blocks_per_shard

    @property
    def halvings(self) -> int:
        """Number of bisection levels needed to split the block range into single blocks."""
        return (self.blocks - 1).bit_length()

    def shard_of(self, block: Column) -> Column:
        return F.floor(block / self.blocks_per_shard)

    def first_slot(self, block: Column) -> Column:
        return (block % self.blocks_per_shard).cast("long") * self.block_rows

    def rows_before(self, block: Column) -> Column:
        shard, (base_size, remainder) = self.shard_of(block), divmod(
            self.rows, self.shards
        )
        return (
            shard * base_size
            + F.least(shard, F.lit(remainder))
            + self.first_slot(block)
        )


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, block_rows: int = 2_000_000
) -> DataFrame:
    """Shuffle rows uniformly, adding a `shard` and a consecutive `slot` within it, both zero-based.

    The first `rows % shards` shards get one extra row; with fewer rows than shards, the trailing
    shards are empty. The result depends only on the rows and arguments, not on input partitioning.
    Nulls are treated as ordinary values, duplicate rows each get a slot, and empty input gives
    empty output. Existing `shard` and `slot` columns are overwritten; all others are preserved.

    No task sorts much more than `block_rows` rows at a time, regardless of the number of shards or
    duplicate rows.
    """
    if shards < 1 or block_rows < 1:
        raise ValueError("shards and block_rows must be at least 1")
    layout = ShardLayout(df.count(), shards, block_rows)
    num_sources = max(MIN_SOURCE_BLOCKS, -(-layout.rows // block_rows))
    source_col, sort_col, rank_col, ends_col, target_col = (
        unused_column_name(df, name)
        for name in ("source", "ticket", "rank", "ends", "target")
    )
    bucketed_df = df.withColumns(
        {
            source_col: F.pmod(row_hash(df, seed, "source"), F.lit(num_sources)),
            sort_col: row_hash(df, seed, "ticket"),
        }
    )
    with Workspace(df.sparkSession) as workspace:
        source_sizes = workspace.materialize(
            bucketed_df.groupBy(source_col).count().toDF("source", "rows")
        )
        if skewed_blocks := source_sizes.filter(
            F.col("rows") > 2 * block_rows
        ).collect():
            is_skewed = F.col(source_col).isin([row.source for row in skewed_blocks])
            salted_df = _redistribute_duplicates(
                bucketed_df.filter(is_skewed), source_col, sort_col, num_sources
            )
            bucketed_df = bucketed_df.filter(~is_skewed).union(salted_df)
            source_sizes = (
                bucketed_df.groupBy(source_col).count().toDF("source", "rows")
            )
        routes = _build_routing_table(
            communication_matrix(source_sizes, num_sources, layout, seed)
        ).toDF(source_col, ends_col)

    source_window = Window.partitionBy(source_col).orderBy(sort_col)
    permuted_df = bucketed_df.withColumn(rank_col, F.row_number().over(source_window))
    routed_df = permuted_df.join(routes.hint("merge"), source_col).withColumn(
        target_col, F.lit(0)
    )
    # Binary search for the first run ending at or after the row's rank, unrolled to allow codegen.
    for level in reversed(range(layout.halvings)):
        next_target = F.col(target_col) + (1 << level)
        is_past_run = F.get(ends_col, next_target - 1) < F.col(rank_col)
        routed_df = routed_df.withColumn(
            target_col, F.when(is_past_run, next_target).otherwise(F.col(target_col))
        )

    target_sort_key = F.xxhash64(F.lit(seed), source_col, rank_col)
    target_rank = F.row_number().over(
        Window.partitionBy(target_col).orderBy(target_sort_key, source_col, rank_col)
    )
    sharded_df = routed_df.drop(ends_col, sort_col).withColumns(
        {
            "shard": layout.shard_of(F.col(target_col)).cast("int"),
            "slot": layout.first_slot(F.col(target_col)) + target_rank - 1,
        }
    )
    return sharded_df.drop(source_col, rank_col, target_col)


def communication_matrix(
    source_sizes: DataFrame, num_sources: int, layout: ShardLayout, seed: int
) -> DataFrame:
    """Sample the number of `rows` each `source` block sends to each `target` block.

    `source_sizes` holds the `rows` count of every non-empty `source`. The target range is bisected
    recursively, and each half samples from its parent's per-source row counts. A task therefore
    holds one count per source, and the full matrix is never collected in one place.
    """
    spark = source_sizes.sparkSession
    zero_sizes = spark.range(num_sources, numPartitions=1).select(
        F.col("id").alias("source"), F.lit(0)
    )
    dense_sizes = (
        source_sizes.union(zero_sizes)
        .groupBy("source")
        .agg(F.sum("rows").alias("rows"))
    )
    source_counts = F.sort_array(F.collect_list(F.struct("source", "rows")))["rows"]
    ranges = dense_sizes.agg(source_counts.alias("stock")).withColumns(
        {"first": F.lit(0), "end": F.lit(layout.blocks)}
    )

    start, end = F.col("first"), F.col("end")
    mid = F.shiftright(start + end + 1, 1)
    population, sample_size = (
        layout.rows_before(bound) - layout.rows_before(start) for bound in (end, mid)
    )
    sampled_counts = _sample_source_counts(
        F.col("stock"), population, sample_size, seed, start, end
    )
    remaining_counts = F.zip_with(
        "stock", "drawn", lambda total, sampled: total - sampled
    )
    child_ranges = F.array(
        make_struct(stock=F.col("drawn"), first=start, end=mid),
        make_struct(stock=remaining_counts, first=mid, end=end),
    )
    for level in range(layout.halvings):
        if level and level % 2 == 0:
            ranges = ranges.repartition(min(1 << level, get_shuffle_partitions(spark)))
        ranges = (
            ranges.withColumn("drawn", sampled_counts)
            .select(F.inline(child_ranges))
            .filter(start < end)
        )
    cells = ranges.select(
        start.alias("target"), F.posexplode("stock").alias("source", "rows")
    )
    return cells.select(F.col("source").cast("long"), "target", "rows")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, *seed: Any
) -> Column:
    """Sample how many of a population's `successes` are selected in `draws` without replacement.

    Log weights are computed by recurrence, and the outcome is selected with the Gumbel-max trick.
    By Hoeffding's bound, the truncated tails have a probability below 1e-21.
    """
    mean = successes.cast("double") * draws / F.greatest(population, F.lit(1))
    margin = 5 * F.sqrt(
        F.least(successes, draws, population - successes, population - draws)
    )
    lower = F.greatest(F.lit(0), successes + draws - population, F.floor(mean - margin))
    upper = F.least(successes, draws, F.ceil(mean + margin))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        gumbel_score = acc["log_weight"] - F.log(-F.log(uniform_hash(*seed, outcome)))
        numerator = (successes - outcome).cast("double") * (draws - outcome)
        denominator = (outcome + 1.0) * (population - successes - draws + outcome + 1)
        return make_struct(
            log_weight=acc["log_weight"] + F.log(numerator / denominator),
            best=F.greatest(
                acc["best"], make_struct(noisy=gumbel_score, outcome=outcome)
            ),
        )

    initial = make_struct(
        log_weight=0.0, best=make_struct(noisy=float("-inf"), outcome=lower)
    )
    return F.aggregate(F.sequence(lower, upper), initial, update_argmax)["best"][
        "outcome"
    ]


def _redistribute_duplicates(
    df: DataFrame, source_col: str, sort_col: str, num_sources: int
) -> DataFrame:
    """Spread duplicates across source blocks: count, re-expand and salt them with a copy index."""
    counts_df = df.groupBy(source_col, sort_col).agg(
        F.any_value(F.struct("*")), F.count("*")
    )
    last_index = F.col("copies") - 1
    chunk_start = F.col("first")
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK - 1, last_index)
    )
    exploded_df = (
        counts_df.toDF("source", "ticket", "row", "copies")
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "ticket", "first")
        .withColumn("copy", F.explode(copy_indices))
    )
    salted_key = F.xxhash64("source", "ticket", "copy")
    reassigned_row = F.col("row").withField(
        source_col, F.pmod(F.xxhash64(salted_key), F.lit(num_sources))
    )
    return exploded_df.select(
        reassigned_row.withField(sort_col, salted_key).alias("row")
    ).select("row.*")


def _sample_source_counts(
    source_counts: Column, population: Column, sample_size: Column, *seed: Any
) -> Column:
    """Sample per-source counts totalling `sample_size`. `source_counts` sums to `population`."""

    def sample_source(acc: Column, row_count: Column) -> Column:
        return let(
            sample_hypergeometric(
                acc["pool"], row_count, acc["wanted"], *seed, F.size(acc["taken"])
            ),
            lambda sampled: make_struct(
                pool=acc["pool"] - row_count,
                wanted=acc["wanted"] - sampled,
                taken=F.concat(acc["taken"], F.array(sampled)),
            ),
        )

    initial = make_struct(
        pool=population, wanted=sample_size, taken=F.array().cast("array<long>")
    )
    return F.aggregate(source_counts, initial, sample_source)["taken"]


def _build_routing_table(matrix: DataFrame) -> DataFrame:
    """Return, for each source, the end rank of each target's run, in target order."""
    run_end = F.sum("rows").over(Window.partitionBy("source").orderBy("target"))
    by_source = matrix.select("source", run_end.alias("end")).groupBy("source")
    return materialize(by_source.agg(F.sort_array(F.collect_list("end")).alias("ends")))
