"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised with its own codebook, so a pair of centroids identifies a cell
(Babenko and Lempitsky, "The inverted multi-index", 2012). A query probes cells in ascending order
of summed centroid distance, defined here as the negative inner product, and the candidates are
reranked by exact score. Cells are packed into shards of bounded size, and each query is routed
only to the shards that contain its cells.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tipsight.llm.batches import map_slices, share
from tipsight.llm.columns import uniform_hash
from tipsight.operators.joins import broadcast_if_small
from tipsight.reporting import log
from tipsight.session import get_shuffle_partitions
from tipsight.sources.storage import Workspace, materialize

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_PROBES_TYPE = pa.list_(pa.struct({"shard": pa.int64(), "cells": pa.list_(pa.int32())}))
_SCORES_PER_BLOCK = 1 << 21
_KMEANS_ITERATIONS = 15
_MIN_SHARD_ROWS = 512


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Codebooks are fitted on at most `sample_rows` vectors, but every vector is indexed. Each
    codebook has enough centroids for about `cell_rows` entries per cell, up to `max_centroids`.
    The probe depth is calibrated to reach `target_recall` against brute force on up to
    `probe_queries` queries. A task holds up to `shard_rows` entries and `query_rows` queries.
    """

    sample_rows: int = 32_768
    max_centroids: int = 1024
    cell_rows: int = 32
    target_recall: float = 0.97
    probe_queries: int = 256
    shard_rows: int = 8192
    query_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Centroid pair (i, j) maps to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> Codebooks:
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(half, num_centroids, rng)
                for half in np.array_split(sample, 2, 1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_half, second_half = np.array_split(vectors, 2, 1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the search frontier."""
        first_half, second_half = np.array_split(query, 2)
        row_distances, rows = _sort_distances(-(self.first @ first_half))
        column_distances, columns = _sort_distances(-(self.second @ second_half))
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An index of materialized `entries` (`id`, `vector`, `cell`) with per-cell entry counts."""

    settings: IndexSettings
    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame

    @classmethod
    def store(
        cls, settings: IndexSettings, codebooks: Codebooks, entries: DataFrame
    ) -> MultiIndex:
        entries = materialize(entries)
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(settings, codebooks, cell_sizes, entries)

    def shard_rows(self) -> int:
        """Return the shard size, reduced if needed for parallelism. Results are unaffected."""
        rows_per_partition = int(self.cell_sizes.sum()) // get_shuffle_partitions(
            self.entries.sparkSession
        )
        return min(max(rows_per_partition, _MIN_SHARD_ROWS), self.settings.shard_rows)


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the integer `id` and double `vector` of rows that are valid for indexing or search.

    Drops null ids and vectors that are null, empty, all zeros or have a null or non-finite
    component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are treated
    as zero-padded. Other columns are ignored.
    """
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return vectors.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex:
    """Index the output of `select_valid_vectors`. An empty index returns no matches."""
    with Workspace(vectors.sparkSession) as workspace:
        vectors = workspace.materialize(vectors)
        codebooks = _fit_codebooks(vectors, settings)
        codebooks_bc = share(vectors.sparkSession, codebooks)
        dimensions = codebooks.dimensions

        def quantise(batch: pa.Array) -> pa.Array:
            return pa.array(
                codebooks_bc.value.cells_of(_to_matrix(batch, dimensions)), pa.int32()
            )

        cells = map_slices(F.col("vector"), quantise, pa.int32())
        return MultiIndex.store(settings, codebooks, vectors.withColumn("cell", cells))


def search(
    index: MultiIndex, queries: DataFrame, k: int, depth: int | None = None
) -> DataFrame:
    """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` must come from `select_valid_vectors`. A query never matches its own id, and returns
    all other entries if there are fewer than `k`. Ties are broken by the smaller id. Every distinct
    vector in the `depth` nearest non-empty cells is scored, regardless of cell size. By default,
    `depth` is computed by `calibrate_depth`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = _prune_duplicate_vectors(index, k)
    settings = index.settings
    dimensions = index.codebooks.dimensions
    probes = materialize(
        _plan_probes(index, queries, k, depth or calibrate_depth(index, queries, k))
    )
    # Replicate hot shards and salt the queries so that each replica serves a subset of them.
    num_replicas = F.ceil(F.count("*") / settings.query_rows).alias("copies")
    replica_counts = broadcast_if_small(probes.groupBy("shard").agg(num_replicas))
    salted_probes = probes.join(replica_counts, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("id"), "copies")
    )
    replicated_entries = (
        _shard_entries(index)
        .join(replica_counts, "shard")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )

    def rerank(shard_queries: pa.Table, shard_entries: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_best_matches(shard_queries, shard_entries, dimensions, k),
            _MATCHES_SCHEMA,
        )

    grouped_queries, grouped_entries = (
        _repartition_fixed(df.drop("copies"), "shard", "copy").groupBy("shard", "copy")
        for df in (salted_probes, replicated_entries)
    )
    return _select_top_k(
        grouped_queries.cogroup(grouped_entries).applyInArrow(
            rerank, from_arrow_schema(_MATCHES_SCHEMA)
        ),
        k,
    )


def calibrate_depth(index: MultiIndex, queries: DataFrame, k: int) -> int:
    """Return the probe depth at which sampled queries reach the target recall on the full index."""
    settings = index.settings
    codebooks = index.codebooks
    sample = _sample_vectors(
        queries, queries.count(), settings.probe_queries, settings.seed
    )
    ground_truth = F.broadcast(
        exact_search(index, sample, k).withColumnRenamed("vec_id", "id")
    )
    ground_truth_cells = (
        index.entries.join(ground_truth, "id")
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
    )
    cells_by_query = dict(ground_truth_cells.collect())

    depths = []
    vectors = _to_matrix(sample["vector"], codebooks.dimensions)
    for query_id, vector in zip(sample["id"].to_pylist(), vectors):
        target_cells = cells_by_query.get(query_id, [])
        remaining_cells = set(target_cells)
        non_empty_cells = (
            cell for cell in codebooks.traverse(vector) if index.cell_sizes[cell]
        )
        for depth, cell in enumerate(non_empty_cells, 1):
            if cell in remaining_cells:
                remaining_cells.remove(cell)
                depths += [depth] * target_cells.count(cell)
            if not remaining_cells:
                break
    if not depths:
        return 1
    depth = int(np.quantile(depths, settings.target_recall, method="higher"))
    recall = np.mean(np.array(depths) <= depth)
    log.info(
        "Recall against brute force on %d queries: %.3f, depth %d",
        len(sample),
        recall,
        depth,
    )
    return depth


def exact_search(index: MultiIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact top `k` matches by brute force for a small, in-memory set of queries."""
    dimensions = index.codebooks.dimensions
    queries_bc = share(index.entries.sparkSession, queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_best_matches(
                queries_bc.value, pa.table(batch), dimensions, k
            )

    return _select_top_k(
        index.entries.mapInArrow(scan_partition, from_arrow_schema(_MATCHES_SCHEMA)), k
    )


def _fit_codebooks(vectors: DataFrame, settings: IndexSettings) -> Codebooks:
    num_rows, max_dimensions = vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    sample = _sample_vectors(vectors, num_rows, settings.sample_rows, settings.seed)
    num_centroids = min(
        math.isqrt(num_rows // settings.cell_rows) + 1, settings.max_centroids
    )
    return Codebooks.fit(
        _to_matrix(sample["vector"], max(max_dimensions or 0, 2)),
        num_centroids,
        settings.seed,
    )


def _sample_vectors(
    vectors: DataFrame, num_rows: int, limit: int, seed: int
) -> pa.Table:
    """Deterministically sample up to `limit` of `num_rows` vectors, regardless of partitioning."""
    sample_key = uniform_hash(seed, F.col("id"))
    return (
        vectors.where(sample_key * num_rows <= limit)
        .orderBy(sample_key, "id")
        .limit(limit)
        .toArrow()
    )


def _repartition_fixed(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce small, compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _prune_duplicate_vectors(index: MultiIndex, k: int) -> MultiIndex:
    """Keep the `k + 1` smallest ids per distinct vector so queries do not score every duplicate.

    Duplicates have the same cell and scores, and ties are broken by the smaller id, so only the
    first `k + 1` can appear in any query's top `k`. The extra entry allows for a self-match.
    """
    entries = index.entries.withColumn("hash", F.xxhash64("vector"))
    with Workspace(entries.sparkSession) as workspace:
        oversized_groups = entries.groupBy("hash").count().where(F.col("count") > k + 1)
        hot_hashes = workspace.materialize(oversized_groups.drop("count"))
        if hot_hashes.isEmpty():
            return index
        hot_hashes = broadcast_if_small(hot_hashes)
        duplicates, other_entries = (
            entries.join(hot_hashes, "hash", how) for how in ("semi", "anti")
        )
        # Rank within salted partitions first to limit skew: only their top rows go to one task.
        salt = F.pmod(
            F.xxhash64("id"),
            F.lit(math.isqrt(get_shuffle_partitions(entries.sparkSession))),
        )
        for window in (
            Window.partitionBy("vector", salt),
            Window.partitionBy("vector"),
        ):
            ranked = duplicates.withColumn(
                "place", F.row_number().over(window.orderBy("id"))
            )
            duplicates = ranked.where(F.col("place") <= k + 1).drop("place")
        return MultiIndex.store(
            index.settings,
            index.codebooks,
            other_entries.union(duplicates).drop("hash"),
        )


def _shard_entries(index: MultiIndex) -> DataFrame:
    """Assign entries to shards in cell order. Cells that span shards are split by id hash."""
    spark = index.entries.sparkSession
    sizes = index.cell_sizes
    cell_ranges = {
        "cell": np.arange(len(sizes)),
        "start": np.cumsum(sizes) - sizes,
        "size": sizes,
    }
    entries_with_ranges = index.entries.join(
        F.broadcast(spark.createDataFrame(pa.table(cell_ranges))), "cell"
    )
    position = F.col("start") + F.pmod(F.xxhash64("id"), "size")
    shard = F.floor(position / index.shard_rows())
    return entries_with_ranges.select("id", "vector", "cell", shard.alias("shard"))


def _plan_probes(
    index: MultiIndex, queries: DataFrame, k: int, depth: int
) -> DataFrame:
    """Return one row per query and `shard`, with the `cells` to probe in that shard."""
    shard_rows = index.shard_rows()
    cell_offsets = [0, *np.cumsum(index.cell_sizes).tolist()]
    routing_bc = share(queries.sparkSession, (index.codebooks, cell_offsets))

    def route_query(vector: np.ndarray) -> list[tuple[int, list[int]]]:
        codebooks, cell_offsets = routing_bc.value
        cells_by_shard = defaultdict(list)
        num_cells = 0
        num_entries = 0
        for cell in codebooks.traverse(vector):
            start = cell_offsets[cell]
            end = cell_offsets[cell + 1]
            if start < end:
                for shard in range(start // shard_rows, (end - 1) // shard_rows + 1):
                    cells_by_shard[shard].append(cell)
                num_cells = num_cells + 1
                num_entries = num_entries + end - start
                if num_cells >= depth and num_entries > k:
                    break
        return list(cells_by_shard.items())

    def route_batch(batch: pa.Array) -> pa.Array:
        vectors = _to_matrix(batch, routing_bc.value[0].dimensions)
        return pa.concat_arrays(
            [pa.array([route_query(vector)], _PROBES_TYPE) for vector in vectors]
        )

    routes = map_slices(
        F.col("vector"), route_batch, _PROBES_TYPE, max_rows=_SCORES_PER_BLOCK // depth
    )
    # Queries are already partitioned by id, so Spark would skip a shuffle on id and coalesce them.
    return _repartition_fixed(queries, F.xxhash64("id")).select(
        "id", "vector", F.inline(routes)
    )


def _find_best_matches(
    queries: pa.Table, entries: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` entries per query, restricted to its `cells` if that column is present."""
    if not entries.num_rows:
        return
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimensions)
    cells, entry_cell_idx = np.unique(entries["cell"].to_numpy(), return_inverse=True)
    for block in queries.combine_chunks().to_batches(
        max(1, _SCORES_PER_BLOCK // len(ids))
    ):
        query_ids, query_vectors = block["id"].to_numpy(), _to_matrix(
            block["vector"], dimensions
        )
        is_candidate = query_ids[:, None] != ids
        if "cells" in block.schema.names:
            is_probed = [
                np.isin(cells, query_cells.values.to_numpy())
                for query_cells in block["cells"]
            ]
            is_candidate &= np.array(is_probed)[:, entry_cell_idx]
        # Use the fast matrix product only to prefilter, as its rounding depends on row position.
        approx_scores = np.where(is_candidate, query_vectors @ vectors.T, -np.inf)
        kth = max(len(ids) - k, 0)
        tolerance = 1e-12 * np.abs(query_vectors) @ np.abs(vectors).max(axis=0)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, entry_idx = np.nonzero(
            is_candidate & ~(approx_scores < cutoff[:, None])
        )
        scores = sum(
            query_vectors[query_idx, dim] * vectors[entry_idx, dim]
            for dim in range(dimensions)
        )
        order = np.lexsort((ids[entry_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield pa.record_batch(
            [query_ids[query_idx[top_k]], ids[entry_idx[top_k]], scores[top_k]],
            _MATCHES_SCHEMA,
        )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to `dimensions`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _sort_distances(distances: np.ndarray) -> tuple[list[float], list[int]]:
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), order.tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(
        points, len(points) * len(centroids) // _SCORES_PER_BLOCK + 1
    )
    return np.concatenate(
        [(half_sq_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = rng.permutation(np.unique(points, axis=0))[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
