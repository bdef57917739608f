from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, settings
from tipsight.llm import queries
from tipsight.llm.sharding import (
    ShardLayout,
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)


def expected_shard_slots(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_samples_follow_hypergeometric_distribution(spark):
    def sample_column(*sizes: int):
        return sample_hypergeometric(
            *(F.lit(size).cast("long") for size in sizes), F.col("id")
        )

    huge_population_col = sample_column(10**12, 10**12 // 4, 1600).alias("huge")
    table = (
        spark.range(4000)
        .select(sample_column(20, 7, 15).alias("small"), huge_population_col)
        .toArrow()
    )
    observed = Counter(table["small"].to_pylist())
    expected = {
        k: 4000 * comb(7, k) * comb(13, 15 - k) / comb(20, 15) for k in range(2, 8)
    }
    assert observed.keys() <= expected.keys()
    assert sum((observed[k] - mean) ** 2 / mean for k, mean in expected.items()) < 20.5
    assert np.mean(table["huge"]) == pytest.approx(400, abs=1)
    assert np.var(table["huge"]) == pytest.approx(300, rel=0.08)


def test_communication_matrix_has_exact_marginals_with_skewed_sources(spark):
    source_counts = {0: 5, 2: 1_000_000, 3: 17, 5: 2_000_001}
    layout = ShardLayout(sum(source_counts.values()), shards=3, block_rows=600_000)
    sizes_df = spark.createDataFrame(
        list(source_counts.items()), "source long, rows long"
    )
    cells = communication_matrix(sizes_df, 6, layout, seed=1).toPandas()
    assert cells.rows.min() >= 0
    assert cells.groupby("source").rows.sum().tolist() == [
        source_counts.get(s, 0) for s in range(6)
    ]
    expected_block_sizes = [600_000, 400_008, 600_000, 400_008, 600_000, 400_007]
    assert cells.groupby("target").rows.sum().tolist() == expected_block_sizes


def test_shuffle_is_balanced_uniform_and_independent_of_partitioning(spark):
    df = spark.range(6001).withColumn("text", F.lit("the same"))
    assignments = collect_sorted_rows(
        shuffle_into_shards(df, 3, block_rows=700), "id", "shard", "slot"
    )
    ids, shards, slots = np.array(assignments).T
    assert ids.tolist() == list(range(6001))
    assert sorted(zip(shards, slots)) == expected_shard_slots(6001, 3)
    # Chi-squared test that input and output positions are independent (81 degrees of freedom).
    counts = np.histogram2d(ids, shards * 2001 + slots, bins=10)[0]
    assert 45 < ((counts - 60) ** 2 / 60).sum() < 127

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = shuffle_into_shards(df.repartition(5), 3, block_rows=700)
        assert (
            collect_sorted_rows(repartitioned_df, "id", "shard", "slot") == assignments
        )
    reseeded_df = shuffle_into_shards(df, 3, seed=1, block_rows=700)
    assert (
        len(
            set(collect_sorted_rows(reseeded_df, "id", "shard", "slot"))
            & set(assignments)
        )
        < 10
    )


def test_duplicate_rows_do_not_skew_source_blocks(spark, monkeypatch):
    max_block_sizes = []

    def communication_matrix_spy(sizes_df, *args):
        max_block_sizes.append(sizes_df.agg(F.max("rows")).first()[0])
        return communication_matrix(sizes_df, *args)

    monkeypatch.setattr(
        "tipsight.llm.sharding.communication_matrix", communication_matrix_spy
    )
    df = spark.range(3000).selectExpr("if(id % 3 = 0, null, id) AS id")
    sharded_rows = shuffle_into_shards(
        with_conflicting_columns(df, "row", "copy"), 2, block_rows=400
    ).collect()
    assert max_block_sizes[0] < 40
    assert Counter(row.id for row in sharded_rows) == Counter(
        row.id for row in df.collect()
    )
    assert sorted(
        (row.shard, row.slot) for row in sharded_rows
    ) == expected_shard_slots(3000, 2)


def test_assigns_a_slot_to_every_edge_case_row(odd_docs, odd_rows, no_docs):
    docs = with_conflicting_columns(odd_docs, "shard", "slot", "_source", "_TARGET")
    docs = docs.withColumn("tags", F.create_map(F.lit("a"), "lang"))
    sharded_rows = shuffle_into_shards(docs, 4).collect()
    assert sorted(
        (row.shard, row.slot) for row in sharded_rows
    ) == expected_shard_slots(len(odd_rows), 4)
    assert Counter(row[:4] for row in sharded_rows) == Counter(odd_rows)
    assert {
        (row["_source"], row["_TARGET"], row["odd.name"]) for row in sharded_rows
    } == {("mine",) * 3}
    assert shuffle_into_shards(no_docs, 2).collect() == []


@pytest.mark.parametrize(("rows", "shards"), [(3, 5), (4, 1)])
def test_handles_fewer_rows_than_shards_and_single_shard(spark, rows, shards):
    sharded_df = shuffle_into_shards(spark.range(rows), shards)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_slots(
        rows, shards
    )


def test_sample_documents_fill_forty_shards(spark, medium_folder, sample_table):
    sharded_df = queries.shuffled_shards(spark, medium_folder)
    rows = sharded_df.collect()
    docs = sample_table("documents").to_pylist()
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_slots(
        len(docs), 40
    )
    expected_sizes = {doc["doc_id"]: len(doc["text"].encode()) + 16 for doc in docs}
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert "Python" not in get_physical_plan(sharded_df)
