"""Ingest exports and raw records into typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.operators.baskets import calendar_feature_columns
from tipsight.operators.ingest import VERDICT_OK, parse_line_records, parse_raw_orders
from tipsight.operators.joins import join_with_dictionary_encoding, sort_merge_join
from tipsight.plans.checks import validate_inputs
from tipsight.reporting import warn_about_stored_rows
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import Workspace, child, store


@dataclass(frozen=True)
class IngestedLines:
    """The stored typed lines, and the quarantined records with their raw text and error reason."""

    lines: DataFrame
    quarantine: DataFrame


def load_flat_lines(inputs: Inputs) -> DataFrame:
    """Validate the three core inputs and left-join each order line to its order and tip."""
    validate_inputs(inputs, allow_empty=True)
    order_tips = sort_merge_join(inputs.orders, inputs.tips, "order_id", "full")
    catalogue_columns = inputs.lines.drop("order_id", "add_to_cart_order").columns
    return join_with_dictionary_encoding(
        inputs.lines, order_tips, "order_id", catalogue_columns, "left"
    )


def load_timed_orders(inputs: Inputs) -> DataFrame:
    """Validate the orders and add the hour and day of week of their wall-clock time."""
    validate_inputs(inputs, allow_empty=True, names=["orders"])
    enriched = inputs.orders.withColumns(calendar_feature_columns())
    return enriched.select(
        *inputs.orders.columns, "order_placed_hour", "order_placed_dow"
    )


def ingest_raw_orders(inputs: Inputs, output: str, strict: bool = False) -> DataFrame:
    """Parse raw orders into `typed_orders`. Invalid values become null, or raise if `strict`."""
    path = child(output, "typed_orders")
    parsed = store(parse_raw_orders(inputs.order_texts, strict), path)
    warn_about_stored_rows(
        "Records with failed values", parsed.filter("n_failed > 0").count(), path
    )
    return parsed


def ingest_line_records(inputs: Inputs, output: str) -> IngestedLines:
    """Parse raw CSV records into `typed_lines`, writing invalid records to `quarantined_lines`."""
    is_valid = F.col("verdict") == VERDICT_OK
    parsed = parse_line_records(inputs.line_records)
    with Workspace(inputs.spark) as work:
        parsed = work.materialize(
            parsed.withColumn("csv_text", F.when(~is_valid, parsed.csv_text))
        )
        valid_lines = parsed.filter(is_valid).drop("csv_text", "verdict")
        invalid_lines = parsed.filter(~is_valid).select(
            "record_id", "csv_text", "verdict"
        )
        return IngestedLines(
            lines=store(valid_lines, child(output, "typed_lines")),
            quarantine=store(invalid_lines, child(output, "quarantined_lines")),
        )
