from __future__ import annotations

import random
from fractions import Fraction
from itertools import accumulate
from math import comb

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    create_dataframe,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows
from tipsight.llm import queries
from tipsight.llm.quality_rules import (
    Rule,
    max_allowed_errors,
    apply_rules,
    filter_by_rules,
    select_cutoffs,
    with_text_counts,
)

SYMBOL_COUNT_RULES = [Rule("symbols", "n_symbols")]


def assert_counts_match_sql(counts_df, documents) -> None:
    with duckdb.connect() as conn:
        expected = conn.register("documents", documents).sql(queries.TEXT_COUNTS_SQL)
        assert_same_table(
            counts_df.select(expected.columns).toArrow(), expected.to_arrow_table()
        )


def exact_allowed_errors(trials: int, risk: float, alpha: float) -> int:
    p = Fraction(str(risk))
    pmf = (
        comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(int(trials * p) + 1)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1


def test_counts_match_sql_on_edge_case_and_repetitive_texts(spark, odd_rows):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab#  \n", k=rng.randrange(80))) for _ in range(300)]
    rows = odd_rows + [(100 + i, text, "en", "web") for i, text in enumerate(texts)]
    docs = create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    assert_counts_match_sql(
        with_text_counts(with_conflicting_columns(docs, "n_words")), docs.toArrow()
    )


def test_binomial_bound_is_exact(spark):
    cases = [(n, 0.05, 0.05) for n in (0, 58, 59)] + [
        (500, 0.03, 0.001),
        (2000, 0.4, 0.01),
    ]
    df = create_dataframe(spark, cases, "trials long, risk double, level double")
    result = df.withColumn("allowed", max_allowed_errors(*map(F.col, df.columns)))
    assert collect_sorted_rows(result) == [
        (*case, exact_allowed_errors(*case)) for case in cases
    ]


def test_cutoffs_are_as_strict_as_corrected_bound_allows_per_stratum(spark):
    # The classes overlap and false rejections cost nothing, so only the bound limits the cutoff.
    rows, labels = [], []
    for lang, count, offset in [("en", 400, 0), (None, 200, 10), ("thin", 10, 0)]:
        for i in range(2 * count):
            text = generate_prose(0, 60) + "#" * (offset + i // 2 * 80 // count)
            labels.append((len(rows), i % 2))
            rows.append((len(rows), text, lang, "web"))
    docs = create_dataframe(spark, rows + rows[:50], DOCUMENTS_SCHEMA)
    labels = create_dataframe(spark, labels * 2, LABELS_SCHEMA)
    cutoffs = select_cutoffs(
        docs, labels, 0.2, 0.9, rejection_cost=0, rules=SYMBOL_COUNT_RULES
    )

    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert cutoffs_by_stratum.keys() == {"en", None}
    flagged_df = apply_rules(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA), cutoffs, SYMBOL_COUNT_RULES
    )
    rejected_counts = dict(
        collect_sorted_rows(flagged_df.where("NOT kept").groupBy("lang").count())
    )
    assert rejected_counts == {
        lang: 2 * row.good_rejected for lang, row in cutoffs_by_stratum.items()
    }
    for lang, count in [("en", 400), (None, 200)]:
        row = cutoffs_by_stratum[lang]
        assert (row.good_documents, row.allowed) == (
            count,
            exact_allowed_errors(count, 0.2, 0.1 / 3),
        )
        assert row.allowed - 5 < row.good_rejected <= row.allowed


def test_filter_drops_junk_and_preserves_columns(spark):
    rows = [
        (i, generate_prose(i) if i % 5 else generate_junk_text(i), "en", "web")
        for i in range(500)
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "kept",
        "n_words",
        "_cutoffs",
        "good",
    )
    labels = [(i, int(i % 5 > 0)) for i in range(300)] + [
        (None, 0),
        (301, None),
        (1, 0),
    ]
    filtered_df = filter_by_rules(
        docs, select_cutoffs(docs, create_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (i, "mine") for i in range(500) if i % 5
    ]


def test_only_base_rules_apply_without_labels(spark, odd_docs, odd_rows, no_docs):
    cutoffs = select_cutoffs(odd_docs, create_dataframe(spark, [], LABELS_SCHEMA))
    flags = collect_sorted_rows(apply_rules(odd_docs, cutoffs), "base_failed", "kept")
    assert len(flags) == len(odd_rows) and set(flags) == {(True, False), (False, True)}
    assert apply_rules(no_docs, cutoffs).collect() == []


def test_counts_and_pass_rates_on_sample_documents(spark, medium_folder, sample_table):
    flagged_df = queries.quality_verdicts(spark, medium_folder)
    assert_counts_match_sql(flagged_df, sample_table("documents"))
    assert "Python" not in get_physical_plan(flagged_df)
    labelled = (
        flagged_df.where("NOT base_failed")
        .toPandas()
        .merge(sample_table("labels").to_pandas())
    )
    pass_rate = labelled.groupby("quality").kept.mean()
    assert pass_rate[1] == pytest.approx(1, abs=0.01) and pass_rate[0] < 0.7


def test_rules_compute_counts_once_and_match_results_from_stored_counts(
    spark, medium_folder
):
    from_counts = queries.quality_verdicts(spark, medium_folder)
    docs = queries.read_documents(spark, medium_folder)
    cutoffs = select_cutoffs(docs, queries.read_table(spark, medium_folder, "labels"))
    from_texts = apply_rules(docs, cutoffs).select(from_counts.columns)
    plan = get_physical_plan(from_texts)
    assert "Python" not in plan and plan.count("xxhash64") == 1
    assert "documents.parquet" not in get_physical_plan(from_counts)
    assert not cutoffs.isEmpty() and collect_sorted_rows(
        from_texts
    ) == collect_sorted_rows(from_counts)
