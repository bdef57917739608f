"""A histogram-based random forest for training sets too large to cache on the cluster.

MLlib keeps a bootstrap weight and a node ID for every order and tree, which for 100 trees is many
times the size of the features. Here each order is encoded once, as a *cell* of one byte per
feature: 2 * bin + tip. Identical cells are aggregated, and their bootstrap weights are recomputed
from a hash on every pass. The algorithm is the same: each tree trains on a Poisson bootstrap of all
orders, and each node uses the best Gini split among sqrt(num_features) candidate features.

Each pass grows all trees by one level. Tasks build histograms by node, feature, bin and tip, a
shuffle merges them per tree, and the driver collects only the best splits. Counts are integers, so
the result does not depend on partitioning or row order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.sources.storage import Workspace, release_shuffle_files

BINS = 32
# As in MLlib, only the bin edges are computed from a sample.
_ROWS_FOR_EDGES = 20_000
_ROWS_PER_TASK = 2_000_000
_BATCHES_AT_ONCE = 4
# A level with more histogram entries than this is split across several passes.
_COUNTS_PER_PASS = 20_000_000
_DRAW_BITS = 16
_LARGEST_TABULATED_MEAN = 16
_LEAF = 255
# Deeper levels have so many nodes that per-cell traversal is cheaper than per-node bitsets.
_SET_LEVELS = 8


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel lists ordered by `depth`, with each node's tip `rate`.

    A cell is routed to node `left`, or to `left + 1` if its byte for `feature` exceeds the
    threshold `limit`. A leaf points to itself.
    """

    feature: list[int]
    limit: list[int]
    left: list[int]
    depth: list[int]
    rate: list[float]

    @classmethod
    def leaf(cls, rate: float = 0.0) -> Tree:
        return cls([0], [_LEAF], [0], [0], [rate])

    def split(
        self, node: int, feature: int, limit: int, child_rates: Sequence[float]
    ) -> range:
        """Split a leaf into two children with the given tip rates, and return their node IDs."""
        children = range(len(self.left), len(self.left) + 2)
        self.feature[node], self.limit[node], self.left[node] = (
            feature,
            limit,
            children[0],
        )
        self.feature.extend([0, 0])
        self.limit.extend([_LEAF, _LEAF])
        self.left.extend(children)
        self.depth.extend([self.depth[node] + 1] * 2)
        self.rate.extend(child_rates)
        return children

    def pruned(self) -> Tree:
        """Return a copy that collapses subtrees whose leaves all predict one class, as in MLlib."""
        predictions: list[bool | None] = [rate > 0.5 for rate in self.rate]
        for node, left in reversed(list(enumerate(self.left))):
            if left != node:
                predictions[node] = (
                    predictions[left]
                    if predictions[left] == predictions[left + 1]
                    else None
                )
        tree, source_nodes = Tree.leaf(self.rate[0]), [0]
        for node, source_node in enumerate(source_nodes):
            if predictions[source_node] is None:
                children = self.left[source_node], self.left[source_node] + 1
                child_rates = [self.rate[child] for child in children]
                tree.split(
                    node,
                    self.feature[source_node],
                    self.limit[source_node],
                    child_rates,
                )
                source_nodes.extend(children)
        return tree


class _Batch:
    """A columnar batch of cells.

    `codes` has one row per feature. `above` holds, for each feature and bin, a bitset of the cells
    in higher bins.
    """

    def __init__(self, cells: pa.Array, num_features: int) -> None:
        cells, self.size = cells.cast(pa.binary(num_features)), len(cells)
        codes = np.frombuffer(cells.buffers()[1] or b"", np.uint8)[
            cells.offset * num_features :
        ]
        self.codes = np.zeros((num_features, -(-self.size // 64) * 64), np.uint8)
        self.codes[:, : self.size] = (
            codes[: self.size * num_features].reshape(self.size, num_features).T
        )
        bitsets = [
            np.packbits(self.codes > limit, axis=1) for limit in range(1, 2 * BINS, 2)
        ]
        self.above = np.concatenate(np.stack(bitsets, axis=1)).view(np.uint64)

    def starts(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's offset into the flattened `codes` array."""
        return features * self.codes.shape[1]


class _Router:
    """An array representation of a tree for vectorized traversal.

    In the top levels, splits are applied to bitsets, 64 cells per operation. This gives each cell a
    *path* with one bit per level, set if the cell took the right branch.
    """

    def __init__(self, tree: Tree) -> None:
        self.feature = np.array(tree.feature)
        self.left = np.array(tree.left)
        self.limit = np.array(tree.limit, np.uint8)
        self.rate = np.array(tree.rate)
        self.splits_by_path, nodes = [], np.array([0])
        for _ in range(min(tree.depth[-1], _SET_LEVELS)):
            bins = np.minimum(self.limit[nodes] // 2, BINS - 1)
            left = self.left[nodes]
            self.splits_by_path.append(self.feature[nodes] * BINS + bins)
            nodes = np.concatenate([left, left + (left != nodes)])
        self.nodes_by_path, self.steps = nodes, tree.depth[-1] - len(
            self.splits_by_path
        )

    def look_up(
        self, node_values: np.ndarray, batch: _Batch, cells: np.ndarray
    ) -> np.ndarray:
        """Route the cells at the given batch indices and return their leaves' `node_values`."""
        paths = self._paths(batch).take(cells)
        if not self.steps:
            return node_values[self.nodes_by_path].take(paths)
        node = self.nodes_by_path.take(paths)
        offsets = batch.starts(self.feature)
        for _ in range(self.steps):
            indices = offsets.take(node)
            indices += cells
            goes_right = batch.codes.take(indices) > self.limit.take(node)
            node = self.left.take(node)
            node += goes_right
        return node_values.take(node)

    def _paths(self, batch: _Batch) -> np.ndarray:
        bitsets = np.empty((len(self.nodes_by_path), batch.above.shape[1]), np.uint64)
        bitsets[0], paths = ~np.uint64(0), np.zeros(batch.size, np.uint8)
        for splits in self.splits_by_path:
            bit = len(splits)
            # Unlike the default mode, "clip" writes to `out` without buffering.
            right = batch.above.take(
                splits, axis=0, out=bitsets[bit : 2 * bit], mode="clip"
            )
            right &= bitsets[:bit]
            bitsets[:bit] ^= right
            right_mask = np.bitwise_or.reduce(right).view(np.uint8)
            paths += np.unpackbits(right_mask, count=batch.size) * np.uint8(bit)
        return paths


@dataclass(frozen=True)
class BinnedForest:
    """A random forest over binned features, with each feature's upper bin `edges`."""

    edges: list[list[float]]
    trees: list[Tree]

    @classmethod
    def fit(
        cls, rows: DataFrame, row_count: int, trees: int, depth: int, seed: int
    ) -> BinnedForest:
        """Train on all `rows`, which need an `order_id`, a `values` feature array and a `tip` label."""
        edges = _compute_bin_edges(rows, row_count, seed)
        forest = [Tree.leaf() for _ in range(trees)]
        rng = np.random.default_rng(seed % 2**64)
        multipliers = rng.integers(2**64, size=trees, dtype=np.uint64) | np.uint64(1)
        features_per_node = math.ceil(math.sqrt(len(edges)))
        nodes_per_pass = max(
            _COUNTS_PER_PASS // (trees * features_per_node * 2 * BINS), 1
        )
        node_queues = [[0] for _ in forest]

        with Workspace(rows.sparkSession) as workspace:
            cells = workspace.materialize(_aggregate_cells(rows, row_count, edges))
            cells = cells.withColumn("key", F.xxhash64(F.lit(seed), "cell"))
            while any(node_queues):
                release_shuffle_files(rows.sparkSession)
                frontiers = {}
                for tree_id, queue in enumerate(node_queues):
                    if nodes := queue[:nodes_per_pass]:
                        del queue[:nodes_per_pass]
                        feature_subsets = rng.random((len(edges), len(nodes))).argsort(
                            axis=0
                        )[:features_per_node]
                        router = _Router(forest[tree_id])
                        frontiers[tree_id] = _NodeFrontier(
                            router, multipliers[tree_id], nodes, feature_subsets
                        )
                for split in _find_best_splits(cells, frontiers, len(edges), row_count):
                    tree, node = forest[split["tree"]], split["node"]
                    tree.rate[node] = split["rate"]
                    if split["gain"] > 0 and tree.depth[node] < depth:
                        child_rates = split["left_rate"], split["right_rate"]
                        for child in tree.split(
                            node, split["feature"], split["limit"], child_rates
                        ):
                            if tree.depth[child] < depth and 0 < tree.rate[child] < 1:
                                node_queues[split["tree"]].append(child)
        return cls(edges, [tree.pruned() for tree in forest])

    @classmethod
    def from_json(cls, text: str) -> BinnedForest:
        data = json.loads(text)
        return cls(data["edges"], [Tree(**tree) for tree in data["trees"]])

    def to_json(self) -> str:
        return json.dumps(
            {"edges": self.edges, "trees": [vars(tree) for tree in self.trees]}
        )

    def probability(self, features_col: Column) -> Column:
        """Predict the tip probability for a feature array by averaging leaf tip rates across trees."""
        edges = self.edges
        routers = [_Router(tree) for tree in self.trees]

        def mean_rate(features):
            cells = _encode_cells(features, edges).dictionary_encode()
            batch = _Batch(cells.dictionary, len(edges))
            cell_indices = np.arange(batch.size)
            total = sum(
                router.look_up(router.rate, batch, cell_indices) for router in routers
            )
            return pa.array(total / len(routers)).take(cells.indices)

        return F.arrow_udf(mean_rate, "double")(features_col)


@dataclass(frozen=True)
class _NodeFrontier:
    """The `nodes` of one tree to evaluate in a pass, each with a column of candidate `features`."""

    router: _Router
    multiplier: np.uint64
    nodes: list[int]
    features: np.ndarray

    def no_counts(self, kind: type) -> np.ndarray:
        """Allocate a zeroed histogram of dtype `kind`, with one row per candidate feature.

        Each row ends with an extra node slot for cells in leaves outside the frontier.
        """
        return np.zeros((len(self.features), (len(self.nodes) + 1) * 2 * BINS), kind)

    def count(self, counts: np.ndarray, batch: _Batch, weights: np.ndarray) -> None:
        in_bag = np.flatnonzero(weights > 0)
        weights = weights.take(in_bag).astype(counts.dtype)
        node_slots = self.router.look_up(self._ranks, batch, in_bag)
        node_offsets = node_slots * (2 * BINS)
        for histogram, feature_offsets in zip(counts, batch.starts(self.features)):
            indices = feature_offsets.take(node_slots, mode="clip")
            indices += in_bag
            np.add(node_offsets, batch.codes.take(indices, mode="wrap"), out=indices)
            np.add.at(histogram, indices, weights)

    @cached_property
    def _ranks(self) -> np.ndarray:
        node_slots = np.full(len(self.router.left), len(self.nodes))
        node_slots[self.nodes] = np.arange(len(self.nodes))
        return node_slots

    def best_splits(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        bin_counts = counts.reshape(len(self.features), -1, BINS, 2)[:, :-1].swapaxes(
            0, 1
        )
        left_counts = bin_counts.cumsum(axis=2, dtype=float).reshape(
            len(self.nodes), -1, 2
        )
        child_counts = np.stack([left_counts, left_counts[:, -1:] - left_counts])
        sizes = child_counts.sum(axis=3)
        rates = child_counts[..., 1] / np.maximum(sizes, 1)
        # For binary labels, this is proportional to the decrease in Gini impurity.
        gains = sizes[0] * sizes[1] * (rates[0] - rates[1]) ** 2
        node_slots = np.arange(len(self.nodes))
        best = gains.argmax(axis=1)
        return {
            "node": np.array(self.nodes),
            "feature": self.features[best // BINS, node_slots],
            "limit": best % BINS * 2 + 1,
            "gain": gains[node_slots, best],
            "rate": rates[0, node_slots, -1],
            "left_rate": rates[0, node_slots, best],
            "right_rate": rates[1, node_slots, best],
        }


class PoissonBootstrap:
    """Generates Poisson bootstrap weights, using each cell's order count as the mean."""

    def __init__(self) -> None:
        probabilities = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
        self._normal = np.array([*map(NormalDist().inv_cdf, probabilities)])
        pmfs = (
            np.cumprod([math.exp(-mean), *(mean / np.arange(1, 100))])
            for mean in range(1, _LARGEST_TABULATED_MEAN + 1)
        )
        quantiles = [pmf.cumsum().searchsorted(probabilities) for pmf in pmfs]
        self._poisson = np.concatenate(quantiles).astype(np.uint8)

    def weights(
        self, keys: np.ndarray, orders: np.ndarray, multipliers: Sequence[np.uint64]
    ) -> Iterator[np.ndarray]:
        """Yield each tree's cell weights, derived from the hashed `keys` and its odd multiplier."""
        table_offsets = (np.minimum(orders, _LARGEST_TABULATED_MEAN) - 1) << _DRAW_BITS
        frequent_cells = np.flatnonzero(orders > _LARGEST_TABULATED_MEAN)
        mean = orders[frequent_cells]
        std = np.sqrt(orders[frequent_cells])
        for multiplier in multipliers:
            draws = (
                keys.view(np.uint64) * multiplier >> np.uint64(64 - _DRAW_BITS)
            ).view(np.int64)
            weights = self._poisson.take(table_offsets + draws)
            if len(frequent_cells):
                # Approximate the Poisson quantiles with the Cornish-Fisher expansion.
                z = self._normal[draws[frequent_cells]]
                weights = weights.astype(np.int64)
                weights[frequent_cells] = np.rint(mean + std * z + (z * z - 1) / 6)
            yield weights


def _compute_bin_edges(rows: DataFrame, row_count: int, seed: int) -> list[list[float]]:
    uniform_draw = F.xxhash64(F.lit(seed), F.lit("edges"), "order_id") / 2.0**64 + 0.5
    sample = (
        rows.filter(uniform_draw <= _ROWS_FOR_EDGES / row_count)
        .select("values")
        .toArrow()
    )

    def compute_feature_edges(values: np.ndarray) -> list[float]:
        distinct_values = np.unique(values)
        if len(distinct_values) <= BINS:
            return ((distinct_values[:-1] + distinct_values[1:]) / 2).tolist()
        return np.unique(
            np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
        ).tolist()

    return [
        compute_feature_edges(values)
        for values in np.array(sample["values"].to_pylist()).T
    ]


def _encode_cells(
    values: pa.Array, edges: Sequence[list[float]], tips: np.ndarray | int = 0
) -> pa.Array:
    matrix = values.flatten().to_numpy().reshape(len(values), len(edges))
    codes = np.empty(matrix.shape, np.uint8)
    for feature, upper_edges in enumerate(edges):
        codes[:, feature] = 2 * np.searchsorted(upper_edges, matrix[:, feature]) + tips
    buffers = [None, pa.py_buffer(codes.tobytes())]
    return pa.Array.from_buffers(pa.binary(len(edges)), len(codes), buffers)


def _aggregate_cells(
    rows: DataFrame, row_count: int, edges: Sequence[list[float]]
) -> DataFrame:
    """Count `orders` per distinct `cell`, partitioned evenly across the cluster's cores."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tips = batch["tip"].to_numpy()
            if not np.isin(tips, (0, 1)).all():
                raise ValueError("A tip must be 0 or 1")
            cells, order_counts = (
                _encode_cells(batch["values"], edges, tips).value_counts().flatten()
            )
            yield pa.record_batch(
                {"cell": cells.cast(pa.binary()), "orders": order_counts}
            )

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.select("values", F.col("tip").cast("double"))
        .mapInArrow(pre_aggregate, "cell binary, orders bigint")
        .repartition(
            num_cores * math.ceil(row_count / (num_cores * _ROWS_PER_TASK)), "cell"
        )
        .groupBy("cell")
        .agg(F.sum("orders").alias("orders"))
    )


def _find_best_splits(
    cells: DataFrame,
    frontiers: Mapping[int, _NodeFrontier],
    num_features: int,
    row_count: int,
) -> list[dict]:
    """Find the best split for every frontier node in a single pass over the cells."""
    count_dtype = np.uint32 if row_count < 2**31 else np.uint64

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bootstrap, histograms = PoissonBootstrap(), {}
        multipliers = [frontier.multiplier for frontier in frontiers.values()]
        batches = iter(batches)
        while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
            histograms = histograms or {
                tree_id: frontier.no_counts(count_dtype)
                for tree_id, frontier in frontiers.items()
            }
            table = pa.Table.from_batches(chunk)
            batch = _Batch(table["cell"].combine_chunks(), num_features)
            keys = table["key"].to_numpy()
            order_counts = table["orders"].to_numpy()
            for tree_id, weights in zip(
                frontiers, bootstrap.weights(keys, order_counts, multipliers)
            ):
                frontiers[tree_id].count(histograms[tree_id], batch, weights)
        for tree_id, histogram in histograms.items():
            downcast = histogram.astype(np.min_scalar_type(histogram.max()))
            row = {
                "tree": tree_id,
                "kind": downcast.dtype.str,
                "counts": downcast.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    def select_splits(partial_histograms):
        tree_id = partial_histograms["tree"][0].as_py()
        total_counts = frontiers[tree_id].no_counts(np.uint64).ravel()
        for dtype, counts in zip(
            partial_histograms["kind"], partial_histograms["counts"]
        ):
            total_counts += np.frombuffer(counts.as_buffer(), dtype.as_py())
        splits = frontiers[tree_id].best_splits(total_counts)
        return pa.table({"tree": np.full(len(splits["node"]), tree_id), **splits})

    splits_schema = (
        "tree bigint, node bigint, feature bigint, limit bigint, "
        "gain double, rate double, left_rate double, right_rate double"
    )
    histograms_df = cells.mapInArrow(
        build_histograms, "tree bigint, kind string, counts binary"
    )
    return (
        histograms_df.groupBy("tree")
        .applyInArrow(select_splits, splits_schema)
        .toArrow()
        .to_pylist()
    )
