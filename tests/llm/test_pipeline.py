from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture
def run_on(spark, tmp_path, sample_table, monkeypatch):
    """Run the pipeline on the given rows and return each stage's input, then the final output."""

    def run(documents: list[tuple], labels: list[tuple]) -> list[pa.Table]:
        for name, rows in {"documents": documents, "labels": labels}.items():
            schema = sample_table(name).schema
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        stage_inputs = []

        def capture_input(stage):
            def run_stage(spark, docs, folder):
                stage_inputs.append(docs.toArrow())
                return stage(spark, docs, folder)

            return run_stage

        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
        return [*stage_inputs, result]

    return run


def test_every_stage_takes_effect(run_on, odd_rows):
    clean_texts = {i: generate_prose(i, 150) for i in range(100, 400)}
    junk_texts = {i: generate_junk_text(i) for i in range(400, 440)}
    uppercase_texts = {
        i: generate_prose(i).upper().replace(" ", "!! ") for i in range(440, 480)
    }
    duplicate_texts = {
        480: clean_texts[100],
        481: clean_texts[101].replace(" ", "  "),
        482: generate_prose(9, 40_000) + "more",
    }
    texts = clean_texts | junk_texts | uppercase_texts | duplicate_texts
    rows = [(i, text, "en", "web" if i % 4 else "books") for i, text in texts.items()]
    labels = [(i, int(i in clean_texts)) for i in range(100, 480) if i % 5]

    *tables, tokens = run_on(rows + odd_rows, labels)
    assert all(table.schema.names == tables[0].schema.names for table in tables)
    _, after_rules, after_classifier, after_dedup, after_mixing = (
        Counter(t["doc_id"].to_pylist()) for t in tables
    )
    assert (
        texts.keys() - after_rules.keys() == junk_texts.keys()
        and not after_rules.keys() & {1, 2, 3, 10, 11}
    )
    assert after_rules.keys() - after_classifier.keys() == uppercase_texts.keys()
    assert after_classifier.keys() - after_dedup.keys() == duplicate_texts.keys()
    only_news_doc_id = odd_rows[-1][0]
    assert (
        after_mixing.keys() < after_dedup.keys() and after_mixing[only_news_doc_id] == 3
    )
    assert Counter(tokens["doc_id"].to_pylist()) == after_mixing
    assert {ids[-1] for ids in tokens["ids"].to_pylist()} == {2}


def test_every_stage_handles_empty_input(run_on):
    assert [table.num_rows for table in run_on([], [])] == [0] * 6


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_each_stage_leaves_edge_case_rows_and_conflicting_columns_unmodified(
    spark, small_folder, odd_docs, name
):
    internal_columns = [
        "kept",
        "n_words",
        "score",
        "predicted",
        "fingerprint",
        "_key",
        "_size",
        "copies",
    ]
    docs = with_conflicting_columns(
        odd_docs, *internal_columns, "_row", "size", "id", "weight"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_folder)
    assert result.dtypes == docs.dtypes
    assert set() < set(result.collect()) <= set(docs.collect())
