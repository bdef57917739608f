from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    create_dataframe,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tipsight.llm import queries
from tipsight.llm.quality_classifier import (
    ClassifierSettings,
    SubwordModel,
    filter_by_quality,
    score_quality,
    train_classifier,
)

FAST_SETTINGS = ClassifierSettings(bucket_bits=14, min_steps=300)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, generate_prose(i) if i % 3 else generate_junk_text(i), "en", "web")
        for i in range(120)
    ]
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [(None, 1), (70, None), (71, 7), (999, 0)]
    return create_dataframe(
        spark,
        [(i, int(i % 3 > 0)) for i in [*range(60), 5]] + invalid_labels,
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_classifier(docs, labels, FAST_SETTINGS)


@pytest.fixture
def examples_seen(monkeypatch) -> list[bytes]:
    captured_texts = []
    monkeypatch.setattr(
        SubwordModel, "fit", lambda texts, *_: captured_texts.extend(texts)
    )
    return captured_texts


def test_features_include_words_bigrams_and_character_ngrams():
    assert len(FAST_SETTINGS.features("aé\n bc".encode())) == 2 + 1 + 6 + 5 + 4
    assert len(FAST_SETTINGS.features(b" \n")) == 0


def test_filter_drops_unseen_junk_and_preserves_columns(docs, model):
    filtered_df = filter_by_quality(
        with_conflicting_columns(docs, "score", "predicted", "_row"), model, 0.7
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (i, "mine") for i in range(120) if i % 3
    ]


def test_training_is_independent_of_partitioning(docs, labels, model):
    retrained_model = train_classifier(
        docs.repartition(5), labels.repartition(3), FAST_SETTINGS
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_training_sample_respects_row_and_byte_limits(docs, labels, examples_seen):
    train_classifier(docs.union(docs), labels, replace(FAST_SETTINGS, max_examples=7))
    assert len(examples_seen) == 7
    train_classifier(docs, labels, replace(FAST_SETTINGS, max_example_bytes=1))
    assert examples_seen[7:] == examples_seen[:1]


def test_scoring_does_not_truncate_long_texts(spark, model):
    prefix = generate_prose(0, 20_000)
    texts_df = create_dataframe(
        spark,
        [(0, prefix), (1, prefix + generate_junk_text(0, 80_000))],
        "id int, text string",
    )
    assert collect_sorted_rows(score_quality(texts_df, model), "id", "predicted") == [
        (0, 1),
        (1, 0),
    ]


def test_edge_case_scores_depend_only_on_text(odd_docs, odd_rows, no_docs, model):
    scored_rows = score_quality(
        with_conflicting_columns(odd_docs, "score", "predicted"), model
    ).collect()
    assert len(scored_rows) == len(odd_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert (
        len({row.score for row in scored_rows if row.text == generate_prose(12)}) == 1
    )
    assert score_quality(no_docs, model).collect() == []


def test_training_handles_empty_input_and_single_class_edge_cases(
    spark, docs, labels, odd_docs, no_docs
):
    untrained_model = train_classifier(no_docs, labels, FAST_SETTINGS)
    assert set(collect_sorted_rows(score_quality(docs, untrained_model), "score")) == {
        (0.5,)
    }
    positive_labels = create_dataframe(
        spark, [(i, 1) for i in (1, 2, 3, 8, 12)], LABELS_SCHEMA
    )
    single_class_model = train_classifier(odd_docs, positive_labels, FAST_SETTINGS)
    assert set(
        collect_sorted_rows(score_quality(docs, single_class_model), "predicted")
    ) == {(1,)}


def test_held_out_sample_documents_are_classified_accurately(
    spark, medium_folder, sample_table
):
    scores = queries.quality_scores(spark, medium_folder).toPandas()
    held_out = scores[scores.held_out].merge(sample_table("labels").to_pandas())
    pass_rate = held_out.groupby("quality").predicted.mean()
    assert pass_rate[1] >= 0.97 and pass_rate[0] <= 0.15


def test_training_excludes_held_out_labels(
    spark, medium_folder, sample_table, examples_seen
):
    queries.train_quality_model(spark, medium_folder)
    ids = sample_table("labels")["doc_id"].to_pylist()
    assert len(examples_seen) == sum(zlib.crc32(str(i).encode()) % 4 != 2 for i in ids)
