from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.event_log import record_events
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_dataframe,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tipsight.llm.columns import BLOOM_FILTER_SLOTS, bloom_prefilter
from tipsight.llm.quality_rules import select_cutoffs


@pytest.mark.parametrize(
    ("slots", "most_rows"), [(BLOOM_FILTER_SLOTS, 510), (64, 1_000), (1, 5_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(spark, slots, most_rows):
    df = with_conflicting_columns(spark.range(5_000), "_slot", "_mask")
    filtered_df = bloom_prefilter(df, spark.range(0, 5_000, 10), "id", slots)
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns
    assert (
        set(range(0, 5_000, 10)) <= set(ids) and len(set(ids)) == len(ids) <= most_rows
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert bloom_prefilter(spark.range(100), spark.range(0), "id").collect() == []


def test_calibration_avoids_shuffling_unlabelled_documents(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("tipsight.operators.joins.BROADCAST_BYTES", 0)
    rows = [
        (i, generate_prose(i) if i < 400 else generate_junk_text(i), "en", "web")
        for i in range(450)
    ]
    unlabelled_df = spark.range(1_000, 51_000).select(
        "id", *map(F.lit, (generate_prose(0), "en", "web"))
    )
    docs = create_dataframe(spark, rows, DOCUMENTS_SCHEMA).union(unlabelled_df)
    labels = create_dataframe(
        spark, [(i, int(i < 400)) for i in range(450)], "doc_id int, quality int"
    )
    with record_events(spark) as metrics:
        cutoffs = select_cutoffs(docs, labels).filter("rule = 'symbols'")
    assert collect_sorted_rows(cutoffs, "good_documents", "bad_rejected") == [(400, 50)]
    assert metrics.shuffled_rows < 10_000
