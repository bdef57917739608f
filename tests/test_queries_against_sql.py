"""Verify that each query with a reference SQL statement returns the same result as that SQL.

Also checks the physical plans of all Spark actions that the queries trigger.
"""

from __future__ import annotations

import sys
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from tests.event_log import Run, record_events
from tests.support import assert_same_table, run_sql, settings, write_inputs
from tipsight import InputError, NotEnoughData
from tipsight.operators.blocks import BLOCK_ROWS_SETTING
from tipsight.queries import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
EMPTY_INPUT_ERRORS = {
    "chosen_features_forest_job": NotEnoughData,
    "complete_tip_histories": NotEnoughData,
    "feature_table_job": InputError,
    "fill_missing_tips_job": NotEnoughData,
    "forest_holdout_scores": NotEnoughData,
    "full_run_job": InputError,
    "point_in_time_features_job": InputError,
    "stream_tip_scoring": NotEnoughData,
    "tip_forecast_job": NotEnoughData,
    "tip_history": NotEnoughData,
    "tip_prediction_job": InputError,
    "tip_submission_job": InputError,
    "weekly_trend_job": NotEnoughData,
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@dataclass(frozen=True)
class QueryResults:
    """Query results or exceptions for one input folder, with the recorded Spark events."""

    folder: str
    results: dict[str, Future]
    run: Run

    def check(self, name: str) -> None:
        assert_same_table(
            self.results[name].result(), run_sql(self.folder, SQL_STATEMENTS[name])
        )


@pytest.fixture(scope="module")
def run_all(spark, request):
    """Run a test's selected queries concurrently, since a single query leaves most cores idle."""

    def run_queries(test_func, input_dir: str, conf: dict[str, str]) -> QueryResults:
        def run_query(name: str):
            session = spark.newSession()
            with settings(session, conf):
                return QUERIES[name](session, input_dir).toArrow()

        cases = [item for item in request.session.items if item.function is test_func]
        query_names = [case.callspec.params["name"] for case in cases]
        with record_events(spark) as recorded_run, ThreadPoolExecutor(5) as pool:
            futures = {name: pool.submit(run_query, name) for name in query_names}
        return QueryResults(input_dir, futures, recorded_run)

    return run_queries


@pytest.fixture(scope="module")
def on_samples(run_all, medium_folder):
    return run_all(test_on_the_sample_tables, medium_folder, {})


@pytest.fixture(scope="module")
def on_awkward_rows(run_all, awkward_folder):
    large_input_conf = {
        BLOCK_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return run_all(
        test_on_awkward_rows_as_if_they_were_large, awkward_folder, large_input_conf
    )


@pytest.fixture(scope="module")
def on_nothing(run_all, tmp_path_factory):
    return run_all(
        test_on_empty_inputs, write_inputs(tmp_path_factory.mktemp("empty")), {}
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_on_the_sample_tables(on_samples, name):
    on_samples.check(name)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_on_awkward_rows_as_if_they_were_large(on_awkward_rows, name):
    on_awkward_rows.check(name)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_inputs(on_nothing, name):
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            on_nothing.results[name].result()
    elif name in SQL_STATEMENTS:
        on_nothing.check(name)
    else:
        expected_row_counts = {
            "approx_order_gap_median": 1,
            "ar_comparison_job": 2,
            "last_order_model_comparison": 3,
        }
        assert on_nothing.results[name].result().num_rows == expected_row_counts.get(
            name, 0
        )


def test_query_plans_have_no_forbidden_operators(
    on_samples, on_awkward_rows, on_nothing
):
    for query_results in (on_samples, on_awkward_rows, on_nothing):
        assert len(query_results.run.plans) >= len(query_results.results)
        for operator in FORBIDDEN_OPERATORS:
            assert [
                node["simpleString"] for node in query_results.run.steps(operator)
            ] == []
