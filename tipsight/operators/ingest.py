"""Parsing and validation of raw text exports into typed records."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.errors import CheckFailed
from tipsight.functions.parsing import (
    parse_csv_fields,
    parse_id,
    parse_timestamp,
    parse_tip,
)
from tipsight.sources.schemas import LINES

VERDICT_OK = "ok"

_ORDER_PARSERS = {
    "order_id": parse_id,
    "user_id": parse_id,
    "order_date": parse_timestamp,
    "tip": parse_tip,
}
# Maximum number of digits guaranteed not to overflow each integer type.
_MAX_DIGITS = {"bigint": 18, "int": 9}


def parse_raw_orders(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw order strings into typed columns, setting unparseable values to null.

    `n_failed` counts parse failures per record; blank values are treated as missing, not failed.
    If `strict` is set, any parse failure raises `CheckFailed`.
    """
    parsed_df = raw_df.withColumns(
        {name: parse(F.col(f"{name}_text")) for name, parse in _ORDER_PARSERS.items()}
    )
    failure_flags = (
        F.when(F.col(name).isNull() & (F.trim(f"{name}_text") != ""), 1).otherwise(0)
        for name in _ORDER_PARSERS
    )
    result_df = parsed_df.select(
        "record_id", *_ORDER_PARSERS, reduce(add, failure_flags).alias("n_failed")
    )
    if strict:
        failed_df = result_df.filter(F.col("n_failed") > 0)
        failure_count, first_record_id = failed_df.agg(
            F.sum("n_failed"), F.min("record_id")
        ).first()
        if failure_count:
            raise CheckFailed(
                f"{failure_count} values cannot be converted, from record {first_record_id} on"
            )
    return result_df


def parse_line_records(raw_df: DataFrame) -> DataFrame:
    """Parse CSV records into typed order line columns, which are null unless `verdict` is `ok`.

    The other `verdict` values are `blank`, `bad_shape`, `header` and `bad_number`.
    """
    text = F.col("csv_text")
    tokenized_df = raw_df.withColumn(
        "fields", parse_csv_fields(text, len(LINES.columns))
    )
    fields = {name: F.col("fields")[index] for index, name in enumerate(LINES.columns)}
    invalid_number_flags = (
        _is_invalid_number(fields[name], _MAX_DIGITS[dtype], required=name in LINES.ids)
        for name, dtype in LINES.columns.items()
        if dtype in _MAX_DIGITS
    )
    verdict = (
        F.when(text.isNull() | (text == ""), "blank")
        .when(F.col("fields").isNull(), "bad_shape")
        .when(fields["order_id"] == "order_id", "header")
        .when(reduce(or_, invalid_number_flags), "bad_number")
        .otherwise(VERDICT_OK)
    )
    typed_cols = (
        F.when(F.col("verdict") == VERDICT_OK, fields[name].try_cast(dtype)).alias(name)
        for name, dtype in LINES.columns.items()
    )
    return tokenized_df.withColumn("verdict", verdict).select(
        "record_id", "csv_text", "verdict", *typed_cols
    )


def _is_invalid_number(field: Column, max_digits: int, required: bool) -> Column:
    return F.coalesce(~field.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), F.lit(required))
