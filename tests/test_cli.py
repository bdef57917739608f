from __future__ import annotations

from pathlib import Path

import pytest

from tipsight.cli import JOBS, main


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Start the test SparkSession so the CLI reuses it."""


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--data" in capsys.readouterr().out


def test_query_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "daily_order_counts\n    Orders per day" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, small_folder, output):
    main(["forecast", "--data", small_folder, "--output", output, "--horizon", "5"])
    assert spark.read.parquet(f"{output}/result").filter("is_forecast").count() == 5


def test_multi_table_job_saves_every_table(small_folder, output):
    orders_path, tips_path = (
        f"{small_folder}/{name}.parquet" for name in ("grocery_orders", "order_tips")
    )
    main(
        [
            "autoregression",
            "--orders",
            orders_path,
            "--tips",
            tips_path,
            "--output",
            output,
        ]
    )
    assert {path.name for path in Path(output).iterdir()} == {"quality", "correlations"}


def test_stream_and_query_commands_print_results(capsys, small_folder, output):
    main(
        [
            "stream-users",
            "--data",
            small_folder,
            "--output",
            output,
            "--files-per-batch",
            "1",
        ]
    )
    main(["query", "weekend_gap", "--data", small_folder])
    stdout = capsys.readouterr().out
    assert "last_order_date" in stdout and "weekday_rate" in stdout


def test_ingest_orders_writes_typed_orders(spark, awkward_folder, output, job_log):
    main(["ingest-orders", "--data", awkward_folder, "--output", output])
    typed_orders_df = spark.read.parquet(f"{output}/typed_orders")
    assert typed_orders_df.count() == 200
    assert (
        f"Records with failed values: {typed_orders_df.filter('n_failed > 0').count()} "
        in job_log.text
    )


def test_failed_check_exits_with_error_message(awkward_folder):
    with pytest.raises(
        SystemExit, match="tipsight: Checks not passed.*labelled_orders"
    ):
        main(["check-inputs", "--data", awkward_folder, "--strict"])
