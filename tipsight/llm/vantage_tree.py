"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

A node routes points farther than its threshold from its vantage point to the outer branch, and
points within threshold plus radius to the inner branch. By the triangle inequality, the distances
of two close points differ by at most the radius, so they share a branch and no cross-branch
comparison is needed. The top levels of a tree partition the corpus into overlapping shards, and
each task builds the subtree for its own shard.

Distances between hashes concentrate around their mean, so a wide overlap would contain most points.
Two trees are therefore built, one for each half of the bits: a close pair is within half the
radius on at least one half, which halves the overlap without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.llm.batches import share
from tipsight.llm.columns import uniform_hash
from tipsight.operators.joins import broadcast_if_small
from tipsight.session import get_shuffle_partitions
from tipsight.sources.storage import Workspace

_FULL_MASK = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
_HALF_MASKS = (np.uint64(0xFFFF_FFFF), np.uint64(0xFFFF_FFFF_0000_0000))
_MAX_LEAF_POINTS = 256
_VANTAGE_CANDIDATES = 8
_SAMPLES_PER_SHARD = 128
_MAX_SAMPLE_SIZE = 4_000_000
_SHARD_ROWS_RANGE = range(8_192, 1_000_000)
_PAIRS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Split:
    """A node that splits on Hamming distance to `vantage` over `mask`, with branch `overlap`."""

    vantage: np.uint64
    mask: np.uint64
    threshold: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        is_inner = distances <= self.threshold + self.overlap
        is_outer = distances > self.threshold
        return points[is_inner], points[is_outer]


def find_best_split(points: np.ndarray, half: int, radius: int) -> Split | None:
    """Find the split with the fewest candidate pairs over sampled vantage points and all thresholds.

    Points identical on this tree's half are split on all bits. Return None if no split reduces the
    pair count enough.
    """
    rng = np.random.default_rng(len(points))
    sample = rng.choice(points, 2048) if len(points) > 2048 else points
    best_split = None
    min_cost = 0.95 * len(sample) ** 2
    for mask, overlap in ((_HALF_MASKS[half], radius // 2), (_FULL_MASK, radius)):
        for vantage in rng.choice(points, _VANTAGE_CANDIDATES):
            distances = np.bitwise_count((sample ^ vantage) & mask)
            cumulative_counts = np.cumsum(
                np.bincount(distances, minlength=65 + overlap)
            )
            costs = (
                cumulative_counts[overlap:] ** 2
                + (len(sample) - cumulative_counts[:65]) ** 2
            )
            if costs.min() < min_cost:
                best_split = Split(vantage, mask, int(costs.argmin()), overlap)
                min_cost = costs.min()
    return best_split


class ShardTrees:
    """Top levels of both trees, built from a sample. Leaves are shards; id parity gives the tree."""

    def __init__(self, sample: np.ndarray, leaf_size: float, radius: int) -> None:
        self._nodes: dict[int, tuple[Split, int, int]] = {}
        for half in (0, 1):
            stack, last_id = [(half, sample)], half
            while stack:
                node_id, points = stack.pop()
                if len(points) > leaf_size and (
                    split := find_best_split(points, half, radius)
                ):
                    self._nodes[node_id] = split, last_id + 2, last_id + 4
                    stack += zip((last_id + 2, last_id + 4), split.branches(points))
                    last_id += 4

    def deal(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard id with the fingerprints assigned to it."""
        stack = [(0, fingerprints), (1, fingerprints)]
        while stack:
            node_id, points = stack.pop()
            if node_id not in self._nodes:
                yield node_id, points
            elif len(points):
                split, *children = self._nodes[node_id]
                stack += zip(children, split.branches(points))


def find_close_pairs(
    points: np.ndarray, half: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield blocks of pairs within `radius`, including all those within `radius // 2` on `half`."""
    stack = [points]
    while stack:
        node_points = stack.pop()
        if len(node_points) > _MAX_LEAF_POINTS and (
            split := find_best_split(node_points, half, radius)
        ):
            stack += split.branches(node_points)
            continue
        block_rows = max(1, _PAIRS_PER_BLOCK // max(len(node_points), 1))
        for start in range(0, len(node_points), block_rows):
            left = node_points[start : start + block_rows]
            right = node_points[start:]
            left_idx, right_idx = np.nonzero(
                np.bitwise_count(left[:, None] ^ right) <= radius
            )
            yield np.stack([left[left_idx], right[right_idx]])[:, left_idx < right_idx]


def find_spanning_links(
    fingerprints: DataFrame,
    radius: int,
    workspace: Workspace,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `radius`.

    The input must be materialized and have distinct `fingerprint` values. Each shard links a
    fingerprint to the minimum of its local component, so the edge count is linear in the component
    size even for dense components. `shard_rows` only affects the execution plan; its default is
    derived from the data and cluster size.
    """
    spark = fingerprints.sparkSession
    num_rows = fingerprints.count()
    rows_per_partition = num_rows // get_shuffle_partitions(spark)
    shard_rows = shard_rows or min(
        max(rows_per_partition, _SHARD_ROWS_RANGE.start), _SHARD_ROWS_RANGE.stop
    )
    sample_rate = min(
        _SAMPLES_PER_SHARD / shard_rows, _MAX_SAMPLE_SIZE / max(num_rows, 1), 1.0
    )
    sample = fingerprints.select("fingerprint").filter(
        uniform_hash(F.col("fingerprint")) < sample_rate
    )
    points = np.sort(_to_unsigned(sample.toArrow()["fingerprint"]))
    trees = share(spark, ShardTrees(points, sample_rate * shard_rows, radius))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shards, members = zip(*trees.value.deal(_to_unsigned(batch["fingerprint"])))
            shard_ids = np.repeat(shards, list(map(len, members)))
            values = np.concatenate(members).view(np.int64)
            yield pa.record_batch({"shard": shard_ids, "fingerprint": values})

    def build_edges(shard: pa.Table) -> pa.Table:
        members = np.sort(_to_unsigned(shard["fingerprint"]))
        roots = _find_roots(
            members, find_close_pairs(members, shard["shard"][0].as_py() % 2, radius)
        )
        is_non_root = roots != np.arange(len(members))
        members = members.view(np.int64)
        return pa.table(
            {"one": members[is_non_root], "other": members[roots[is_non_root]]}
        )

    sharded_df = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard long, fingerprint long"
    )
    tiles = _tile_oversized_shards(workspace.materialize(sharded_df), 2 * shard_rows)
    return tiles.groupBy("shard", "tile").applyInArrow(
        build_edges, "one long, other long"
    )


def _tile_oversized_shards(sharded_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Hash-partition shards that no vantage point could split, with one `tile` per pair of parts."""
    part_counts = sharded_df.groupBy("shard").agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_part = F.col("other")
    replicated_df = sharded_df.join(
        broadcast_if_small(part_counts), "shard"
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile_id = F.least(part, other_part) * F.col("parts") + F.greatest(part, other_part)
    filtered_df = replicated_df.filter((part != other_part) | (F.col("parts") == 1))
    return filtered_df.select("shard", tile_id.alias("tile"), "fingerprint")


def _find_roots(points: np.ndarray, pair_blocks: Iterator[np.ndarray]) -> np.ndarray:
    """Run union-find over sorted `points` and return the index of each one's component minimum."""
    parents = np.arange(len(points))

    def find(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            parents[nodes], grandparents := parents[parents[nodes]]
        ):
            parents[nodes] = grandparents
        return grandparents

    for pairs in pair_blocks:
        endpoints = np.searchsorted(points, pairs)
        while endpoints.size:
            endpoints = find(endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
    return find(np.arange(len(points)))


def _to_unsigned(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
