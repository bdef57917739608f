from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.event_log import Run, record_events
from tests.llm.corpus import create_dataframe, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, settings
from tipsight.llm import queries
from tipsight.llm.columns import word_count
from tipsight.llm.mixing import MixSettings, cyclic_weights, mix_documents, plan_mix
from tipsight.operators.blocks import BLOCK_ID

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            s: budget * weights[s] / sum(weights[t] for t in uncapped) for s in uncapped
        }
        newly_capped = {s: 3 * sizes[s] for s in uncapped if shares[s] > 3 * sizes[s]}
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_balanced(plan: pd.DataFrame, weights: dict) -> None:
    targets = compute_expected_targets(
        plan.groupby("source")["size"].sum().to_dict(), weights
    )
    assert (
        plan.copies.between(0, 3).all() and ((plan.copies - plan.rate).abs() < 1).all()
    )
    for source, rows in plan.groupby("source"):
        sizes, target = rows["size"], targets[source]
        assert (rows.source_size == sizes.sum()).all()
        assert rows.target.to_numpy() == pytest.approx(target, rel=1e-12)
        assert sizes @ rows.rate == pytest.approx(target, rel=2e-4)
        assert abs(sizes @ rows.copies - target) <= sizes.max() / 2 + 2e-3 * target


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(0)
    sources = (
        ["hot"] * 6000
        + ["mid"] * 1500
        + ["nearly_full"] * 330
        + ["tiny"] * 20
        + ["single"]
    )
    sizes = rng.lognormal(5, 1.2, len(sources)).astype(int).tolist()
    weights = {"hot": 1.0, "mid": 1.0, "nearly_full": 0.28, "tiny": 2.0, "single": 1e-5}
    docs = create_dataframe(
        spark, list(zip(range(len(sizes)), sources, sizes)), SIZED_DOCS_SCHEMA
    )
    return docs, create_dataframe(spark, list(weights.items()), WEIGHTS_SCHEMA), weights


def test_sampling_rates_scale_with_size_meet_targets_and_are_deterministic(
    spark, skewed
):
    docs, weights_df, weights = skewed
    plan = plan_mix(docs, weights_df).toPandas()
    assert_balanced(plan, weights)
    unclipped = plan[plan.rate.between(1e-6, 2.999) & (plan["size"] > 0)]
    log_rate_slopes = (np.log(unclipped.rate) / unclipped["size"]).groupby(
        unclipped.source
    )
    assert (log_rate_slopes.max() - log_rate_slopes.min()).max() < 1e-12
    assert log_rate_slopes.mean()["hot"] < 0 < log_rate_slopes.mean()["mid"]

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mix_documents(
            with_conflicting_columns(docs.repartition(5), "copies", "_plan"), weights_df
        )
        copy_counts = Counter(collect_sorted_rows(mixed_df, "doc_id", "copies"))
    assert copy_counts == {
        (i, "mine"): n for i, n in zip(plan.doc_id, plan.copies) if n
    }


def test_zero_length_power_gives_uniform_rate_per_source(skewed):
    docs, weights_df, weights = skewed
    plan = plan_mix(docs, weights_df, MixSettings(length_power=0)).toPandas()
    assert_balanced(plan, weights)
    np.testing.assert_allclose(plan.rate, plan.target / plan.source_size, rtol=1e-6)


def test_sample_documents_are_mixed_with_5_2_1_weights(
    spark, medium_folder, sample_table
):
    mixed_df = queries.source_mix(spark, medium_folder)
    plan = mixed_df.toPandas()
    docs = sample_table("documents").to_pylist()
    sources = sorted({doc["source"] for doc in docs})
    assert_balanced(
        plan, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    expected_sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert dict(zip(plan.doc_id, plan["size"])) == expected_sizes
    assert (plan.taken == plan["size"] * plan.copies).all()
    assert "Python" not in get_physical_plan(mixed_df)


def test_handles_edge_case_rows_and_null_source(odd_docs, odd_rows):
    sized_docs = with_conflicting_columns(
        odd_docs, "rate", "target", "plan"
    ).withColumn("size", word_count("text"))
    plan = (
        plan_mix(sized_docs, cyclic_weights(sized_docs, (5, 2, 1)))
        .drop("text")
        .toPandas()
    )
    assert len(plan) == len(odd_rows)
    weights = {"books": 5, "news": 2, "web": 1, "Éditions": 5, "null": 2}
    assert_balanced(plan.fillna({"source": "null"}), weights)


def test_many_sources_shuffle_only_samples_and_block_totals_to_single_partition(
    spark, tiny_blocks
):
    sources = [f"{'aZé😀'[number % 4]}{number}" for number in range(300)]
    sizes = np.random.default_rng(1).lognormal(4, 2, 1200).astype(int) + 1
    rows = [(i, sources[i % 300], size) for i, size in enumerate(sizes.tolist())]
    docs = create_dataframe(spark, [*rows, (-1, None, 70)], SIZED_DOCS_SCHEMA)
    with record_events(spark) as run:
        plan = plan_mix(docs, cyclic_weights(docs, (5, 2, 1))).toPandas()
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate([*sorted(sources), "null"])
    }
    assert_balanced(plan.fillna({"source": "null"}), weights)
    windows = Run(dict(enumerate(run.steps("Window"))))
    assert windows.plans
    for exchange in windows.steps("Exchange", "SinglePartition"):
        subtree = Run({0: exchange})
        assert subtree.steps("Sample") or subtree.steps(
            "HashAggregate", f"keys=[{BLOCK_ID}"
        )


def test_sources_without_tokens_or_weight_get_zero_copies(spark):
    rows = [
        (1, "empty", 0),
        (2, "empty", None),
        (3, "unlisted", 50),
        (4, "zero", 50),
        (5, "a", 10),
    ]
    weights = [
        ("empty", 1.0),
        ("zero", 0.0),
        ("a", 1.0),
        ("absent", 1.0),
        ("zero", None),
    ]
    plan_df = plan_mix(
        create_dataframe(spark, rows, SIZED_DOCS_SCHEMA),
        create_dataframe(spark, weights, WEIGHTS_SCHEMA),
    )
    expected = [(1, 0.0, 0), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0), (5, 30.0, 3)]
    assert collect_sorted_rows(plan_df, "doc_id", "target", "copies") == expected


def test_empty_input_returns_empty_plan(spark):
    empty_df = create_dataframe(spark, [], SIZED_DOCS_SCHEMA)
    assert plan_mix(empty_df, cyclic_weights(empty_df, [1])).collect() == []
