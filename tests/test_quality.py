from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import collect_sorted_rows
from tipsight import CheckFailed, InputError
from tipsight.operators.ingest import parse_raw_orders
from tipsight.operators.quality import TableExpectation, check_columns, max_text_lengths
from tipsight.plans import checks

CLEAN_TABLES = {
    "orders": [(1, 7, datetime(2024, 1, 1)), (2, 7, None)],
    "lines": [(1, 10, None, "", None, None, None, None)],
    "tips": [(1, True), (2, None)],
    "template": [(0, 2)],
}


def test_clean_inputs_pass_strict_checks(make_inputs):
    inputs = make_inputs(**CLEAN_TABLES)
    assert checks.check_inputs(inputs, strict=True).count() == 16
    assert checks.check_joins(inputs, strict=True).count() == 4


@pytest.mark.parametrize(
    "check, change, culprit",
    [
        (checks.check_inputs, {"template": []}, "tip_template"),
        (checks.check_inputs, {"tips": [(1, True), (2, False)]}, "labelled_orders"),
        (checks.check_inputs, {"tips": [(1, True), (None, False)]}, "order_tips"),
        (checks.check_joins, {"template": [(0, 2), (1, 2)]}, "tip_template"),
    ],
)
def test_failed_check_raises_only_in_strict_mode(make_inputs, check, change, culprit):
    inputs = make_inputs(**{**CLEAN_TABLES, **change})
    assert set(
        collect_sorted_rows(check(inputs).filter("NOT passed"), "table_name")
    ) == {(culprit,)}
    with pytest.raises(CheckFailed, match=culprit):
        check(inputs, strict=True)


def test_missing_columns_always_raise(spark):
    with pytest.raises(InputError, match="Missing columns in numbers: price, unit"):
        check_columns(
            {"numbers": TableExpectation(spark.range(3), ["id", "price", "unit"], [])}
        )


def test_max_text_lengths_counts_code_points_and_nulls(spark):
    df = spark.createDataFrame(
        [("🍓é", -1000, None), ("", 1, "a")], "a string, b int, c string"
    )
    assert collect_sorted_rows(max_text_lengths(df)) == [("a", 2), ("b", 5), ("c", 3)]


def test_strict_parsing_accepts_blanks_and_rejects_failed_casts(make_inputs):
    # The second record is deliberately corrupted for the test.
    records = [(1, "7", " ", None, ""), (2, "x", "8", "soon", "1")]
    raw_df = make_inputs(order_texts=records).order_texts
    parsed_df = parse_raw_orders(raw_df.filter("record_id = 1"), strict=True)
    assert collect_sorted_rows(parsed_df) == [(1, 7, None, None, None, 0)]
    with pytest.raises(
        CheckFailed, match="2 values cannot be converted, from record 2 on"
    ):
        parse_raw_orders(raw_df, strict=True)
