"""Command-line interface: `python -m tipsight JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame

from tipsight.errors import CheckFailed, InputError, NotEnoughData
from tipsight.plans import (
    autoregression,
    checks,
    chosen_features,
    features,
    forecasts,
    full_run,
    ingestion,
    order_updates,
    prediction,
    seasonality,
    trends,
    warehouse,
)
from tipsight.queries import all_queries
from tipsight.reporting import log
from tipsight.session import build_session, suppress_unpartitioned_window_warnings
from tipsight.sources.inputs import Inputs
from tipsight.sources.schemas import INPUT_TABLES
from tipsight.sources.storage import child, store
from tipsight.streaming import aggregates, orders, scoring
from tipsight.streaming.runner import RunningStream

JOBS: dict[str, Callable[..., Any]] = {
    "check-inputs": checks.check_inputs,
    "check-joins": checks.check_joins,
    "check-links": checks.check_links,
    "ingest-orders": ingestion.ingest_raw_orders,
    "ingest-lines": ingestion.ingest_line_records,
    "features": features.build_features,
    "point-in-time-features": features.build_point_in_time_features,
    "train-forest": chosen_features.train_and_save_forest,
    "predict": prediction.predict_template,
    "submit": prediction.submit_predictions,
    "compare-models": prediction.compare_on_latest_orders,
    "compare-lags": autoregression.compare_ar1_and_ar2,
    "autoregression": autoregression.fit_auto_order_model,
    "fill-tips": autoregression.impute_missing_tips,
    "trend": trends.compute_rate_trend,
    "weekly-trend": trends.weekly_trend,
    "elapsed-week-trend": trends.elapsed_week_trend,
    "seasonality": seasonality.analyse_seasonality,
    "next-day": seasonality.classify_next_day,
    "forecast": forecasts.forecast_tip_share,
    "forecast-per": forecasts.forecast_per,
    "backtest": forecasts.backtest_daily_rate,
    "backtest-per": forecasts.backtest_per,
    "rebuild-warehouse": warehouse.rebuild_warehouse,
    "resume-warehouse": warehouse.resume_load,
    "keyed-warehouse": warehouse.load_deduplicated,
    "append-orders": order_updates.append_orders,
    "upsert-orders": order_updates.upsert_orders,
    "run-everything": full_run.run_everything,
    "stream-hourly-shares": aggregates.track_hourly_shares,
    "stream-baskets": aggregates.track_baskets,
    "stream-users": aggregates.track_users,
    "stream-labels": orders.join_order_and_tip_streams,
    "stream-deliveries": orders.ingest_deliveries,
    "stream-upserts": orders.upsert_deliveries,
    "stream-scores": scoring.score_requests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query and show the first rows of each DataFrame it returns.

    If the command does not write its own output, the DataFrames are saved under `--output` when given.
    """
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with _run_command(options) as (result, is_stored):
            for name, df in _tables(result).items():
                if options.output and not is_stored:
                    df = store(df, child(options.output, name))
                print(f"{name}:")
                df.show()
    except (InputError, CheckFailed, NotEnoughData) as error:
        raise SystemExit(f"tipsight: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tipsight", description="Analyse tips on grocery orders."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--data", help="folder with the inputs under their usual names"
        )
        job_parser.add_argument(
            "--output", required=_stores_output(job), help="folder for results"
        )
        job_parser.add_argument(
            "--zone", default="UTC", help="for times stored as instants (UTC)"
        )
        for table in INPUT_TABLES:
            job_parser.add_argument(
                _to_flag(table), metavar="PATH", help="if it is not in --data"
            )
        _add_options(job_parser, job)
    queries = all_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run one of the ready-made queries.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those listed below"
    )
    query_parser.add_argument("--data", required=True, help="folder with the inputs")
    query_parser.add_argument("--output", help="folder for the result")
    return parser


def _add_options(parser: argparse.ArgumentParser, source: Any) -> None:
    """Add a CLI option for each job parameter with a default, or each settings dataclass field."""
    hints = typing.get_type_hints(
        type(source) if dataclasses.is_dataclass(source) else source
    )
    for name, default in _get_defaults(source).items():
        if dataclasses.is_dataclass(default):
            _add_options(parser, default)
        elif isinstance(default, bool):
            parser.add_argument(_to_flag(name), action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                _to_flag(name), nargs="+", default=default, metavar="NAME"
            )
        else:
            arg_type = (typing.get_args(hints[name]) or [hints[name]])[0]
            parser.add_argument(
                _to_flag(name), type=arg_type, default=default, help="(%(default)s)"
            )


def _get_option_values(options: argparse.Namespace, source: Any) -> dict[str, Any]:
    """Return the parsed values of the options `_add_options` added for a job or settings dataclass."""
    return {
        name: (
            dataclasses.replace(default, **_get_option_values(options, default))
            if dataclasses.is_dataclass(default)
            else getattr(options, name)
        )
        for name, default in _get_defaults(source).items()
    }


@contextmanager
def _run_command(options: argparse.Namespace) -> Iterator[tuple[Any, bool]]:
    """Run a command, yielding its result and whether it writes its own output."""
    spark = build_session()
    suppress_unpartitioned_window_warnings(spark)
    if options.command == "query":
        yield all_queries()[options.name](spark, options.data), False
        return
    job = JOBS[options.command]
    input_paths = {
        name: getattr(options, name) for name in INPUT_TABLES if getattr(options, name)
    }
    output_args = [options.output] if _stores_output(job) else []
    with Inputs(spark, options.data, options.zone, **input_paths) as inputs:
        yield job(inputs, *output_args, **_get_option_values(options, job)), bool(
            output_args
        )


def _tables(result: Any) -> Mapping[str, DataFrame]:
    if isinstance(result, RunningStream):
        return {"result": result.finish()}
    return {"result": result} if isinstance(result, DataFrame) else vars(result)


def _get_defaults(source: Any) -> dict[str, Any]:
    if dataclasses.is_dataclass(source):
        return vars(source)
    parameters = inspect.signature(source).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _stores_output(job: Callable[..., Any]) -> bool:
    return "output" in inspect.signature(job).parameters


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
