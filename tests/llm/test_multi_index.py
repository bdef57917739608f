from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import create_dataframe, with_conflicting_columns
from tests.support import collect_sorted_rows
from tipsight.llm import multi_index, queries
from tipsight.llm.multi_index import (
    Codebooks,
    IndexSettings,
    build_index,
    search,
    select_valid_vectors,
)
from tipsight.session import get_shuffle_partitions

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_search(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: float(np.dot(vectors[query_id], v))
            for i, v in vectors.items()
            if i != query_id
        }
        top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]
    return sorted(results)


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(r[0], r[2]) for r in results} & {(r[0], r[2]) for r in ground_truth}
    ) / len(ground_truth)


def test_traversal_yields_each_cell_once_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = np.ones(5)
    distances = -np.add.outer(codebooks.first.sum(axis=1), codebooks.second.sum(axis=1))
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_sample_search_meets_recall_target_with_exact_scores(
    spark, medium_folder, sample_table
):
    table = sample_table("embeddings").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    ground_truth = brute_force_search(vectors, [i for i in vectors if i % 20 == 0], 20)
    results = collect_sorted_rows(queries.nearest_neighbours(spark, medium_folder))
    assert [row[:2] for row in results] == [row[:2] for row in ground_truth]
    assert recall(results, ground_truth) >= 0.9
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_prunes_clusters_and_shards_skewed_cell_without_losing_recall(spark):
    rng = np.random.default_rng(1)
    centres = 6 * rng.normal(size=(30, 8))
    points = centres[rng.integers(30, size=1500)] + rng.normal(size=(1500, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.round().tolist()))
    valid_df = select_valid_vectors(
        create_dataframe(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    )
    settings = IndexSettings(
        sample_rows=600, cell_rows=4, shard_rows=100, query_rows=20
    )
    index = build_index(valid_df, settings)
    queries_df = valid_df.filter("id % 10 = 0")

    assert index.cell_sizes.sum() == 1500 and index.cell_sizes.max() >= 500
    shard_sizes = collect_sorted_rows(
        multi_index._shard_entries(index).groupBy("shard").count(), "count"
    )
    assert shard_sizes[-1][0] < 150
    depth = multi_index.calibrate_depth(index, queries_df, 10)
    assert depth < np.count_nonzero(index.cell_sizes) / 4
    results = collect_sorted_rows(search(index, queries_df, 10, depth))
    assert recall(results, brute_force_search(vectors, range(0, 1500, 10), 10)) >= 0.95


def test_duplicate_vectors_are_pruned_and_results_match_brute_force(spark):
    points = np.random.default_rng(2).normal(0, 9, size=(300, 6)).round()
    points[::3], points[1::30] = 3 * points[0], 2 * points[1]
    vectors = dict(enumerate(points.tolist(), -100))
    valid_df = select_valid_vectors(
        create_dataframe(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    )
    index = build_index(valid_df)

    assert index.entries.count() == 300
    assert (
        multi_index._prune_duplicate_vectors(index, 4).cell_sizes.sum() == 190 + 2 * 5
    )
    results_df = search(index, valid_df, 4, depth=len(index.cell_sizes))
    assert collect_sorted_rows(results_df) == brute_force_search(vectors, vectors, 4)


def test_probe_planning_uses_all_shuffle_partitions_for_few_queries(spark):
    points = np.random.default_rng(3).normal(size=(200, 4))
    valid_df = select_valid_vectors(
        create_dataframe(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    )
    probes_df = multi_index._plan_probes(build_index(valid_df), valid_df, k=3, depth=2)
    assert probes_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, 1.0],
        3: [-1.0, 5.0],
        -20: [3.0, 0.0],
    }
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        *valid_vectors.items(),
        (1, [2.0, 1.0]),
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        (4, [7.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    df = with_conflicting_columns(
        create_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        "id",
        "vector",
        "cell",
        "score",
    )
    valid_df = select_valid_vectors(df)
    valid_vectors[4] = [7.0, 0.0]
    assert collect_sorted_rows(
        search(build_index(valid_df), valid_df, 20)
    ) == brute_force_search(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    valid_df = select_valid_vectors(create_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
    assert search(build_index(valid_df), valid_df, 3).collect() == []
