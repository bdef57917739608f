from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.event_log import record_events
from tests.support import get_physical_plan, collect_sorted_rows, settings
from tipsight import InputError, Inputs
from tipsight.operators import joins
from tipsight.plans.ingestion import ingest_line_records, load_flat_lines
from tipsight.sources import change_log
from tipsight.sources.change_log import ChangeLog, make_latest_batch_merge
from tipsight.sources.csv_files import (
    MAX_UNCOMPRESSED_ROWS_SETTING,
    read_csv,
    write_csv,
)
from tipsight.sources.storage import (
    SHARED_FOLDER_SETTING,
    Workspace,
    materialize,
    create_scratch_folder,
)

# Synthetic test data: characters and tokens that CSV readers often mishandle.
TEXT_FRAGMENTS = [*'",\\ \t#\0\ufeff\u2028é🍓', "NA", "null"]
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "8k"}


@pytest.fixture
def text_file(tmp_path):
    def write(name, text):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF])
@pytest.mark.parametrize("line_breaks", [[], ["\r"], ["\n", "\r", "\r\n"]])
def test_csv_round_trip_preserves_arbitrary_text(spark, output, line_breaks, splits):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS + line_breaks, k=rng.randrange(5)))
        for _ in range(6000)
    ]
    rows = list(zip(texts[::2], range(3000), texts[1::2]))
    write_csv(
        spark.createDataFrame(rows, "first string, id int, last string").coalesce(2),
        output,
    )
    with settings(spark, splits):
        df = read_csv(spark, output, {"id": "int", "first": "string", "last": "string"})
    assert collect_sorted_rows(df) == [
        (row_id, first or None, last or None) for first, row_id, last in rows
    ]


@pytest.mark.parametrize("name", ['a "b", c', 'a "b",\n\n"c"\r\n'])
def test_large_csv_file_is_parsed_in_parallel(spark, text_file, name):
    escaped_name = name.replace('"', '""')
    path = text_file(
        "large +1%.csv", "id,name\r\n" + f'1,"{escaped_name}"\r\n' * 5000 + "\r\n"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, SMALL_SPLIT_CONF | no_coalesce_conf), record_events(
        spark
    ) as run:
        df = read_csv(spark, path, {"id": "int", "name": "string"})
    rows_per_task = collect_sorted_rows(
        df.groupBy(F.input_file_name()).count(), "count"
    )
    assert len(rows_per_task) >= 8 and rows_per_task[-1][0] < 1000
    assert collect_sorted_rows(df) == [(1, name)] * 5000
    assert (run.shuffled_rows > 0) == ("\n" in name)


def test_records_can_span_splits_and_files_are_parsed_independently(
    spark, text_file, tmp_path
):
    multiline_text = "a line, and another\n" * 2000
    text_file("all/long.csv", f'id,name\n1,"{multiline_text}"\n2,short')
    text_file("all/stray.csv", "id,name\n" + '3,5" nail\n' * 2000)
    text_file("all/small.csv", 'id,name\n4,"x\ny"\n')
    with settings(spark, SMALL_SPLIT_CONF):
        df = read_csv(spark, str(tmp_path / "all"), {"id": "int", "name": "string"})
        assert collect_sorted_rows(df) == [
            (1, multiline_text),
            (2, "short"),
            *[(3, '5" nail')] * 2000,
            (4, "x\ny"),
        ]
        text_file("all/swapped.csv", f'name,id\n"{multiline_text}",5')
        with pytest.raises(Exception, match="header does not conform"):
            read_csv(spark, str(tmp_path / "all"), {"id": "string", "name": "string"})


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_timestamps_preserve_wall_clock_time_across_units(
    spark, tmp_path, session_zone
):
    dst_gap_micros = 1_710_037_800_000_001
    for i, (unit, zone) in enumerate([("ns", None), ("ns", "UTC"), ("us", "UTC")]):
        epoch_values = (
            [dst_gap_micros * 1000 + 999, -1, None]
            if unit == "ns"
            else [dst_gap_micros, -1, None]
        )
        dates = pa.array(epoch_values, pa.timestamp(unit, zone))
        orders = pa.table(
            {"order_id": [1, 2, 3], "user_id": [7] * 3, "order_date": dates}
        )
        pq.write_table(orders, tmp_path / f"{unit}{i}.parquet")
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    expected = [None, just_before_epoch, datetime(2024, 3, 10, 2, 30, 0, 1)]

    def read_order_dates(pattern, **options):
        orders_df = Inputs(spark, orders=str(tmp_path / pattern), **options).orders
        return [ts for (ts,) in collect_sorted_rows(orders_df, "order_date")]

    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert read_order_dates("ns*.parquet") == [
            ts for ts in expected for _ in range(2)
        ]
        assert read_order_dates("us2.parquet") == expected
        assert read_order_dates("ns1.parquet", zone="Asia/Tokyo")[2] == datetime(
            2024, 3, 10, 11, 30, 0, 1
        )


@pytest.mark.parametrize("index_header", ["", "Unnamed: 0"])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_csv_columns_are_resolved_by_header_name(
    spark, text_file, job_log, index_header, newline
):
    files = {
        "orders": [
            "order_date,extra,user_id,order_id",
            "2024-03-10 02:30:00.000001,x,7.0,1",
        ],
        "tips": [f"{index_header},tip,order_id", "0,True,1", "1,,2", "2,False,3"],
        "template": [f"{index_header},order_id,tip", "4,2,"],
        "lines": [
            "department,department_id,aisle,aisle_id,add_to_cart_order,product_id,order_id,"
            "product_name",
            'NA,4,,3,1,2,1,"a ""b"",\nc"',
            "x,4,y,3,1,2,3,z",
        ],
    }
    paths = {
        name: text_file(f"{name}.csv", newline.join([*rows, ""]))
        for name, rows in files.items()
    }
    inputs = Inputs(spark, **paths)
    assert collect_sorted_rows(load_flat_lines(inputs)) == [
        (
            1,
            2,
            1,
            'a "b",\nc',
            3,
            None,
            4,
            "NA",
            7,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            1,
        ),
        (3, 2, 1, "z", 3, "y", 4, "x", None, None, 0),
    ]
    assert collect_sorted_rows(inputs.template) == [(4, 2)]
    assert "Input tips: 3 rows, columns ['order_id', 'tip']" in job_log.text


def test_byte_order_mark_is_stripped_from_header(spark, text_file):
    path = text_file("marked.csv", "\ufeffid,name\n1,milk\n")
    assert collect_sorted_rows(read_csv(spark, path, {"id": "int"})) == [(1,)]
    assert collect_sorted_rows(
        read_csv(spark, path, {"id": "int", "name": "string"})
    ) == [(1, "milk")]


def test_errors_name_missing_files_and_columns(
    spark, text_file, tmp_path, small_folder
):
    with pytest.raises(InputError, match="grocery_orders.parquet"):
        Inputs(spark, str(tmp_path)).locate("orders")
    with pytest.raises(InputError, match="No location"):
        Inputs(spark).locate("tips")
    with pytest.raises(InputError, match=": tip"):
        Inputs(spark, tips=text_file("tips.csv", "order_id\n1\n")).tips.collect()
    with pytest.raises(InputError, match="No header"):
        Inputs(spark, tips=text_file("nothing.csv", "")).tips.collect()
    with pytest.raises(InputError, match="user_id, order_date"):
        Inputs(spark, orders=f"{small_folder}/order_tips.parquet").orders.collect()
    with pytest.raises(TypeError, match="tipps"):
        Inputs(spark, tipps="anywhere")


@pytest.mark.parametrize(
    "files, complaint",
    [
        (["order_id,tip\n1.5,True\n"], "Cannot read order_id as bigint: 1.5"),
        (["order_id,tip\n1,maybe\n"], "Cannot read tip as boolean: maybe"),
        (["order_id,tip\n1,True,surplus\n"], "MALFORMED"),
        (["order_id,tip\n1,0\n", "tip,order_id\n1,0\n"], "header does not conform"),
    ],
)
def test_malformed_csv_raises(spark, text_file, tmp_path, files, complaint):
    for i, text in enumerate(files):
        text_file(f"tips/{i}.csv", text)
    with pytest.raises(Exception, match=complaint):
        Inputs(spark, tips=str(tmp_path / "tips")).tips.collect()


def test_reads_partition_columns(spark, small_folder, output):
    lines_df = Inputs(spark, small_folder).lines
    lines_df.write.partitionBy("department_id").parquet(output)
    assert collect_sorted_rows(
        Inputs(spark, lines=output).lines
    ) == collect_sorted_rows(lines_df)


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, small_folder):
    cohort_df = (
        Inputs(spark, small_folder).orders.filter("user_id <= 80000").select("order_id")
    )
    plan = get_physical_plan(cohort_df)
    assert "LessThanOrEqual(user_id,80000)" in plan
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint>" in plan


def test_bad_records_are_quarantined_with_raw_text(make_inputs, spark, output):
    inputs = make_inputs(
        line_records=[(1, "1,2,3,milk,4,dairy,5,chilled"), (2, "1,2"), (3, None)]
    )
    ingest_line_records(inputs, output)
    lines_df = spark.read.parquet(f"{output}/typed_lines")
    quarantined_df = spark.read.parquet(f"{output}/quarantined_lines")
    assert collect_sorted_rows(lines_df) == [
        (1, 1, 2, 3, "milk", 4, "dairy", 5, "chilled")
    ]
    assert collect_sorted_rows(quarantined_df) == [
        (2, "1,2", "bad_shape"),
        (3, None, "blank"),
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_workspaces_and_staged_csv_inputs_are_cleaned_up(
    spark, text_file, shared_tables
):
    initial_tables = shared_tables()
    tips_path = text_file("tips.csv", "order_id,tip\n1,0")
    with Workspace(spark) as workspace, Inputs(spark, tips=tips_path) as inputs:
        assert collect_sorted_rows(workspace.materialize(inputs.tips)) == [(1, 0)]
        assert len(shared_tables() - initial_tables) == 2
    assert shared_tables() == initial_tables


def test_shared_folder_setting_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


class TestChangeLog:
    SCHEMA = "key int, value string, batch_id bigint"

    @pytest.fixture
    def table(self, spark, output):
        return ChangeLog(spark, output, self.SCHEMA, make_latest_batch_merge(["key"]))

    def test_append_upserts_by_key_and_is_idempotent(self, spark, table):
        assert table.read().isEmpty()
        table.append(
            spark.createDataFrame([(1, "old", 0), (2, "kept", 0)], self.SCHEMA)
        )
        before_update_df = table.read()
        update_df = spark.createDataFrame(
            [(5, None, 1)], "batch_id int, value string, key int"
        )
        table.append(update_df)
        table.append(update_df)
        assert collect_sorted_rows(table.read()) == [(1, None, 5), (2, "kept", 0)]
        assert collect_sorted_rows(before_update_df) == [(1, "old", 0), (2, "kept", 0)]

    def test_failed_replace_preserves_existing_rows(self, spark, table):
        df = spark.createDataFrame([(1, "old", 0)], self.SCHEMA)
        table.replace(df)
        with pytest.raises(Exception, match="power cut"):
            table.replace(
                df.withColumn("value", F.raise_error("power cut").cast("string"))
            )
        table.append(df.withColumn("key", F.lit(2)))
        assert collect_sorted_rows(table.read()) == [(1, "old", 0), (2, "old", 0)]

    def test_compacts_when_changes_exceed_snapshot_size(
        self, spark, table, output, monkeypatch
    ):
        monkeypatch.setattr(change_log, "_SMALLEST_COMPACTION", change_log._FILE_COST)
        for batch_id in range(8):
            table.append(
                spark.createDataFrame(
                    [(1, str(batch_id), batch_id)], self.SCHEMA
                ).coalesce(1)
            )
        assert collect_sorted_rows(table.read()) == [(1, "7", 7)]
        assert table.entries().count() < 4
        assert 1 < len(list(Path(output).iterdir())) < 8


def test_only_multiline_records_are_shuffled(spark, text_file):
    path = text_file(
        "rare.csv", "id,name\n" + ("1,milk\n" * 5000 + '2,"a\nb\nc"\n') * 2
    )
    with settings(spark, SMALL_SPLIT_CONF), record_events(spark) as run:
        df = read_csv(spark, path, {"id": "int", "name": "string"})
    assert collect_sorted_rows(df) == [(1, "milk")] * 10_000 + [(2, "a\nb\nc")] * 2
    assert run.shuffled_rows < 100


@pytest.mark.parametrize("most_plain, suffix", [("3", ".csv"), ("2", ".gz")])
def test_only_large_exports_are_gzipped(spark, output, most_plain, suffix):
    rows = [(1, 'a "b",\r\nc'), (2, None), (3, " é ")]
    with settings(spark, {MAX_UNCOMPRESSED_ROWS_SETTING: most_plain}):
        write_csv(spark.createDataFrame(rows, "id int, name string"), output, len(rows))
    assert {part.suffix for part in Path(output).glob("part-*")} == {suffix}
    assert (
        collect_sorted_rows(read_csv(spark, output, {"id": "int", "name": "string"}))
        == rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_flat_lines_broadcast_product_catalogue_only_if_small(
    make_inputs, no_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    milk_line = (1, 5, 1, "milk", 1, "dairy", 1, "chilled")
    unnamed_line = (2, 5, 1, None, None, "", 1, None)
    inputs = make_inputs(
        orders=[(1, 7, None)],
        lines=[milk_line, milk_line, unnamed_line],
        tips=[(2, True)],
    )
    flat_df = load_flat_lines(inputs)
    assert ("BroadcastHashJoin" in get_physical_plan(flat_df)) == (broadcast_bytes > 0)
    assert collect_sorted_rows(flat_df) == [(*milk_line, 7, None, None)] * 2 + [
        (*unnamed_line, None, None, 1)
    ]
