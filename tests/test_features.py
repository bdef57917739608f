from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.event_log import record_events
from tests.support import (
    assert_same_table,
    get_physical_plan,
    read_saved_csv,
    collect_sorted_rows,
    run_sql,
    settings,
    copy_orders_with_time_type,
    write_inputs,
)
from tipsight import CheckFailed, InputError, Inputs, NotEnoughData
from tipsight.operators.blocks import TASK_ROWS_SETTING
from tipsight.operators.feature_table import FEATURE_TABLE_COLUMNS, build_feature_table
from tipsight.operators.line_history import compute_prior_order_rates
from tipsight.operators.tip_history import tip_history
from tipsight.plans.features import (
    FEATURES_FILE,
    build_features,
    build_point_in_time_features,
)
from tipsight.queries import users
from tipsight.queries.features import (
    FEATURE_TABLE_JOB_SQL,
    POINT_IN_TIME_FEATURES_JOB_SQL,
    PRIOR_ORDER_TIP_RATES_SQL,
    USER_PURCHASE_FEATURES_SQL,
    user_purchase_features,
)
from tipsight.queries.sql_parts import ORDER_GAPS_CTE
from tipsight.sources.csv_files import MAX_UNCOMPRESSED_ROWS_SETTING, write_csv

ORDERS = [
    (1, 1, datetime(2024, 1, 1, 9)),
    (2, 2, datetime(2024, 1, 2, 18)),
    (3, 1, datetime(2024, 1, 6, 18)),
    (4, 1, datetime(2024, 1, 7, 12)),
    (5, 3, datetime(2024, 2, 5, 7)),
    (6, 2, datetime(2024, 1, 4, 18)),
]
PRODUCT_CATEGORIES = {
    10: (1, "fruit", 1, "produce"),
    11: (2, "greens", 1, "produce"),
    20: (3, "beer", 2, "alcohol"),
}
BASKETS = {1: [10, 11], 2: [10, 20], 3: [10], 4: [10, 20], 99: [10]}
LINES = [
    (order_id, product, position, "name", *PRODUCT_CATEGORIES[product])
    for order_id, basket in BASKETS.items()
    for position, product in enumerate(basket, 1)
]
TIPS = [(1, True), (2, False), (3, False), (5, True), (6, True)]
DEFAULT_TIP_RATE = 0.500111


def test_features_match_hand_computed_values(make_inputs, output, job_log):
    table = build_features(make_inputs(orders=ORDERS, lines=LINES, tips=TIPS), output)
    columns = table.orderBy("order_id").toArrow().to_pydict()
    expected = {
        "order_time_since_last_hours": [48, 48, 129, 18, 48, 48],
        "order_dept_tip_rate": [1, 1, 2 / 3, 0.25, None, None],
        "order_aisle_tip_rate": [DEFAULT_TIP_RATE, 1, 0.5, 1 / 6, None, None],
        "user_product_tip_prob": [
            DEFAULT_TIP_RATE,
            DEFAULT_TIP_RATE,
            1,
            0.5,
            DEFAULT_TIP_RATE,
            DEFAULT_TIP_RATE,
        ],
        "order_has_alcohol": [0, 1, 0, 1, 0, 0],
        "user_total_purchase_count": [5, 2, 5, 5, None, 2],
        "user_unique_product_count": [3, 2, 3, 3, None, 2],
        "user_total_product_purchase_count": [5, 2, 5, 5, 0, 2],
        "user_frequent_purchase_hour": [9, 18, 9, 9, 7, 18],
        "user_frequent_purchase_dow": [0, 1, 0, 0, 0, 1],
        "user_avg_order_interval_hours": [73.5, 48, 73.5, 73.5, 48, 48],
        "tip": [1, 0, 0, None, 1, 1],
    }
    for name, values in expected.items():
        assert columns[name] == pytest.approx(values), name
    assert "1 lines have no order" in job_log.text


def test_output_is_overwritten_only_when_validation_passes(make_inputs, output):
    build_features(make_inputs(orders=ORDERS, lines=LINES, tips=TIPS), output)
    build_features(make_inputs(orders=ORDERS[:4], lines=LINES, tips=TIPS), output)
    with pytest.raises(CheckFailed, match="7 rows for 6 orders"):
        build_features(
            make_inputs(orders=ORDERS, lines=LINES, tips=[*TIPS, (5, False)]), output
        )
    saved = read_saved_csv(Path(output) / FEATURES_FILE)
    assert tuple(saved.columns) == FEATURE_TABLE_COLUMNS
    assert sorted(saved.order_id) == [1, 2, 3, 4]


def test_rejects_null_user_id(make_inputs, output):
    inputs = make_inputs(orders=[*ORDERS, (7, None, None)], lines=LINES, tips=TIPS)
    with pytest.raises(InputError, match="column_name=user_id"):
        build_features(inputs, output)


def test_csv_inputs_give_the_same_features(spark, awkward_folder, tmp_path, output):
    parquet_inputs = Inputs(spark, awkward_folder)
    csv_paths = {name: str(tmp_path / name) for name in ("orders", "lines", "tips")}
    for name, path in csv_paths.items():
        write_csv(getattr(parquet_inputs, name), path)
    table = build_features(Inputs(spark, **csv_paths), output)
    assert_same_table(table.toArrow(), run_sql(awkward_folder, FEATURE_TABLE_JOB_SQL))


@pytest.mark.parametrize(
    "time_type, session_zone",
    [(pa.timestamp("ns"), "UTC"), (pa.timestamp("us", "UTC"), "America/New_York")],
)
def test_nanosecond_and_tz_aware_timestamps_give_the_same_features(
    spark, awkward_folder, tmp_path, output, time_type, session_zone
):
    inputs = Inputs(
        spark,
        awkward_folder,
        orders=copy_orders_with_time_type(awkward_folder, tmp_path, time_type),
    )
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        table = build_features(inputs, output).toArrow()
    assert_same_table(table, run_sql(awkward_folder, FEATURE_TABLE_JOB_SQL))


def test_feature_job_limits_scans_and_cleans_up_intermediate_tables(
    spark, medium_folder, output, no_broadcasts, shared_tables
):
    tables_before = shared_tables()
    with record_events(spark) as run:
        build_features(Inputs(spark, medium_folder), output)
    assert 0 < run.scans_of("order_lines") <= 5
    assert len(run.steps("Window", "lag(order_date")) == 1
    assert len(shared_tables() - tables_before) == 1


def test_supports_string_ids_and_custom_parameters(make_inputs, tiny_blocks):
    inputs = make_inputs(orders=ORDERS, lines=LINES, tips=TIPS)

    def with_string_ids(df):
        id_columns = {"order_id", "user_id"}.intersection(df.columns)
        return df.withColumns(
            {name: F.format_string("id-%d", name) for name in id_columns}
        )

    input_dfs = map(with_string_ids, (inputs.orders, inputs.lines, inputs.tips))
    table = build_feature_table(*input_dfs, default_rate=0.25, alcohol="produce")
    first_row = collect_sorted_rows(
        table, "order_id", "user_alcohol_purchase_count", "order_aisle_tip_rate"
    )[0]
    assert first_row == ("id-1", 4, 0.25)


def test_prior_rates_exclude_current_and_same_timestamp_orders(make_inputs):
    orders = [ORDERS[0], (2, 2, ORDERS[0][2]), ORDERS[2]]
    inputs = make_inputs(orders=orders, lines=LINES, tips=TIPS)
    rates = compute_prior_order_rates(inputs.orders, inputs.lines, inputs.tips)
    assert collect_sorted_rows(rates) == [
        (1, DEFAULT_TIP_RATE, DEFAULT_TIP_RATE),
        (2, DEFAULT_TIP_RATE, DEFAULT_TIP_RATE),
        (3, 0.5, 0.5),
    ]


def test_tip_history_options(make_inputs):
    inputs = make_inputs(orders=ORDERS[:4], tips=TIPS)

    def collect_history(**options):
        return collect_sorted_rows(
            tip_history(inputs.orders, inputs.tips, 1, tips_only=True, **options)
        )

    assert collect_history() == [(1, 0, 1), (1, 1, 0), (2, 0, 0)]
    assert collect_history(padding=None) == [(1, 0, 1), (1, 1, None), (2, 0, None)]
    assert collect_history(complete_only=True) == [(1, 0, 1)]
    with pytest.raises(InputError, match="user_id"):
        tip_history(inputs.orders.drop("user_id"), inputs.tips)
    with pytest.raises(NotEnoughData):
        tip_history(inputs.orders, inputs.tips.where("order_id > 4"))


def test_approximate_distinct_count_and_median_are_within_tolerance(spark, folder):
    exact = run_sql(folder, USER_PURCHASE_FEATURES_SQL).to_pandas().dropna()
    merged = exact.merge(
        users.approx_user_unique_products(spark, folder).toPandas(), how="outer"
    )
    assert (merged.total_purchases == merged.user_total_purchase_count).all()
    assert (
        (merged.unique_products / merged.user_unique_product_count)
        .between(0.95, 1.05)
        .all()
    )
    assert (
        merged.unique_ratio == merged.unique_products / merged.total_purchases
    ).all()

    gaps = (
        run_sql(folder, f"WITH {ORDER_GAPS_CTE} SELECT gap FROM gaps")
        .to_pandas()
        .gap.dropna()
    )
    count, median = users.approx_order_gap_median(spark, folder).first()
    assert count == len(gaps)
    assert max((gaps < median).sum(), (gaps > median).sum()) <= 0.501 * count + 1


@pytest.fixture(scope="module")
def full_baskets(tmp_path_factory):
    """Write 200 orders of 100 lines each, with few repeat purchases per user."""
    order_products = (
        (n, (n * 37 + position) % 3000) for n in range(200) for position in range(100)
    )
    return write_inputs(
        tmp_path_factory.mktemp("baskets"),
        orders=[(n, n % 50, datetime(2024, 1, 1 + n % 28)) for n in range(200)],
        lines=[
            (n, p, 1, "food", 1, f"aisle {p % 20}", 1, f"dept {p % 3}")
            for n, p in order_products
        ],
        tips=[(n, n % 3 == 0) for n in range(180)],
    )


def test_feature_job_shuffles_each_line_once_and_gzips_large_output(
    spark, full_baskets, output, no_broadcasts
):
    with settings(spark, {MAX_UNCOMPRESSED_ROWS_SETTING: "199"}), record_events(
        spark
    ) as run:
        table = build_features(Inputs(spark, full_baskets), output)
    assert run.shuffled_rows < 1.2 * 20_000
    assert_same_table(table.toArrow(), run_sql(full_baskets, FEATURE_TABLE_JOB_SQL))
    saved = pd.concat(
        map(pd.read_csv, (Path(output) / FEATURES_FILE).glob("part-*.csv.gz"))
    )
    assert sorted(saved.order_id) == list(range(200))


def test_cumulative_rates_carry_across_arrow_batches(
    spark, awkward_folder, output, tiny_blocks
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        table = build_features(Inputs(spark, awkward_folder), output)
    assert_same_table(table.toArrow(), run_sql(awkward_folder, FEATURE_TABLE_JOB_SQL))


def test_point_in_time_features_shuffle_each_line_once(
    spark, full_baskets, output, no_broadcasts
):
    with record_events(spark) as run:
        table = build_point_in_time_features(Inputs(spark, full_baskets), output)
    assert run.shuffled_rows < 1.2 * 20_000
    assert_same_table(
        table.toArrow(), run_sql(full_baskets, POINT_IN_TIME_FEATURES_JOB_SQL)
    )


def get_shuffle_partition_counts(df):
    return set(
        re.findall(r"hashpartitioning\((\w+)#\w+, (\d+)\)", get_physical_plan(df))
    )


def test_purchase_features_scale_partitions_with_line_count(spark, full_baskets):
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        result = user_purchase_features(spark, full_baskets)
    assert get_shuffle_partition_counts(result) >= {
        ("order_id", "20"),
        ("user_id", "20"),
    }
    assert_same_table(
        result.toArrow(), run_sql(full_baskets, USER_PURCHASE_FEATURES_SQL)
    )


def test_purchase_counts_scale_partitions_with_line_count(spark, full_baskets):
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        result = users.user_product_purchase_counts(spark, full_baskets)
    assert get_shuffle_partition_counts(result) == {
        ("order_id", "20"),
        ("user_id", "20"),
    }
    expected = run_sql(full_baskets, users.USER_PRODUCT_PURCHASE_COUNTS_SQL)
    assert_same_table(result.toArrow(), expected)


def test_prior_rates_shuffle_rows_per_order_not_per_category(
    spark, full_baskets, no_broadcasts
):
    inputs = Inputs(spark, full_baskets)
    with record_events(spark) as run:
        rates = compute_prior_order_rates(
            inputs.orders, inputs.lines, inputs.tips
        ).toArrow()
    assert run.shuffled_rows < 10 * 200
    assert_same_table(rates, run_sql(full_baskets, PRIOR_ORDER_TIP_RATES_SQL))


def test_prior_rates_exclude_timestamp_ties_across_arrow_batches(
    spark, awkward_folder, tiny_blocks
):
    inputs = Inputs(spark, awkward_folder)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        rates = compute_prior_order_rates(
            inputs.orders, inputs.lines, inputs.tips
        ).toArrow()
    assert_same_table(rates, run_sql(awkward_folder, PRIOR_ORDER_TIP_RATES_SQL))
