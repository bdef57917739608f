from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    WORD_PATTERN,
    create_dataframe,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tipsight.llm import queries
from tipsight.llm.components import find_component_roots
from tipsight.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    near_duplicate_groups,
)
from tipsight.llm.vantage_tree import ShardTrees, find_close_pairs
from tipsight.sources.storage import Workspace


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(points: list[int], radius: int) -> list[int]:
    """Return the smallest index in each point's connected component."""
    values = np.array(points, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    groups = np.arange(len(points))
    while (
        groups != (merged := np.where(adjacency, groups, len(points)).min(axis=1))
    ).any():
        groups = merged
    return groups.tolist()


def generate_edge_case_points(seed: int, count: int) -> np.ndarray:
    """Generate random points, near-duplicate chains, a dense cluster and shared-prefix points."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 2**64, count, np.uint64).tolist()
    for _ in range(count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), False)
        )
        points.append(points[rng.integers(len(points))] ^ flip_mask)
    points += [
        sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 2), 2)
    ]
    points += rng.integers(0, 2**14, count // 2).tolist()
    return np.unique(np.array(points, np.uint64))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("abAÉé \t\n\x0b\x1c\u00a0😀") | st.just("tie " * 40_000 + "break " * 40_000)
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_sharded_tree_search_finds_exactly_the_pairs_within_radius(radius):
    points = generate_edge_case_points(radius, 1500)
    left_idx, right_idx = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    shards = list(ShardTrees(points[::5], 200, radius).deal(points))
    pair_batches = [
        pairs
        for shard, shard_points in shards
        for pairs in find_close_pairs(shard_points, shard % 2, radius)
    ]
    assert (
        len(shards) > 6
        and max(len(shard_points) for _, shard_points in shards) < len(points) / 2
    )
    assert set(zip(*np.hstack(pair_batches))) == set(
        zip(points[left_idx], points[right_idx])
    )


def test_grouping_with_small_shards_and_tiles_matches_brute_force(spark):
    points = generate_edge_case_points(0, 200)
    indexed_points = list(enumerate(points.view(np.int64).tolist()))
    df = create_dataframe(spark, indexed_points, "member long, fingerprint long")
    with Workspace(spark) as workspace:
        roots = [
            r
            for _, r in collect_sorted_rows(
                group_fingerprints(df, 3, workspace, 24), "member", "root"
            )
        ]
    assert [roots.index(root) for root in roots] == brute_force_groups(
        points.tolist(), 3
    )


def test_finds_component_roots_of_long_chain_and_star_graph(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    with Workspace(spark) as workspace:
        roots = collect_sorted_rows(
            find_component_roots(
                create_dataframe(spark, edges, "a long, b long"), workspace
            )
        )
    assert roots == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]


def test_sample_documents_and_edited_copies_match_brute_force(
    spark, tmp_path, sample_table
):
    texts = sample_table("documents")["text"].to_pylist()
    texts += [f"{text} postscript" for text in texts[:100]]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = brute_force_groups(fingerprints, 3)
    assert len(set(groups)) < len(set(fingerprints)) < len(texts)
    expected = [
        (i, f"{bits:016x}", group)
        for i, (bits, group) in enumerate(zip(fingerprints, groups))
    ]
    assert (
        collect_sorted_rows(queries.simhash_components(spark, str(tmp_path)))
        == expected
    )


def test_edge_case_rows_are_grouped_by_text(odd_docs):
    groups = near_duplicate_groups(
        with_conflicting_columns(odd_docs, "fingerprint", "member", "root")
    )
    member_rows = [(2, 1), (3, 1), (None, 1), (6, 5), (None, 12), (None, None)]
    root_rows = [(i, i) for i in (1, 4, 5, 7, 8, 9, 10, 11, 12, 12, 12, -(2**63))]
    assert Counter(collect_sorted_rows(groups, "doc_id", "component_id")) == Counter(
        member_rows + root_rows
    )


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs, odd_rows):
    docs = with_conflicting_columns(odd_docs, "_key", "_place", "fingerprint")
    deduplicated_df = drop_near_duplicates(docs)
    dropped_rows = {
        (2, ""),
        (3, odd_rows[2][1]),
        (None, None),
        (6, "two words"),
        (None, generate_prose(12)),
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        {r[:2] for r in odd_rows} - dropped_rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
    assert drop_near_duplicates(no_docs).collect() == []
