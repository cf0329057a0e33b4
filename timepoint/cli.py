"""Command-line interface for running a configured job, or a named query over a directory of tables."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from timepoint.jobs.end_to_end import records_to_forecasts
from timepoint.jobs.evaluation import backtest_forecasters, evaluate
from timepoint.jobs.explain import explain, fit_model
from timepoint.jobs.explore import explore
from timepoint.jobs.features import build_features, load_period
from timepoint.jobs.forecast import (
    forecast_next_calls,
    forecast_series,
    summarize_paths,
)
from timepoint.jobs.ingest import ingest, validate
from timepoint.jobs.series import build_series, merge_slots
from timepoint.jobs.training import compare_forecasters, train_forecaster
from timepoint.plans import (
    exploration,
    forecasts,
    preparation,
    quality,
    regression,
    routes,
    series,
    streams,
)
from timepoint.session import get_session
from timepoint.streaming.forecasts import stream_forecasts
from timepoint.streaming.monitors import stream_route_slots, stream_summary
from timepoint.streaming.records import stream_features, stream_scores

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest,
        validate,
        build_features,
        load_period,
        explore,
        explain,
        fit_model,
        build_series,
        merge_slots,
        forecast_series,
        forecast_next_calls,
        summarize_paths,
        train_forecaster,
        compare_forecasters,
        backtest_forecasters,
        evaluate,
        records_to_forecasts,
        stream_features,
        stream_summary,
        stream_route_slots,
        stream_forecasts,
        stream_scores,
    )
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        preparation,
        quality,
        exploration,
        routes,
        regression,
        series,
        forecasts,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def load_job_settings(config_path: Path, job_name: str) -> dict[str, Any]:
    """Load a job's section of a TOML file and validate it against the job's signature before Spark starts."""
    sections = tomllib.loads(config_path.read_text(encoding="utf-8"))
    if job_name not in sections:
        raise ValueError(f"{config_path} has no section [{job_name}]")
    try:
        inspect.signature(JOBS[job_name]).bind(None, **sections[job_name])
    except TypeError as error:
        raise ValueError(f"section [{job_name}] of {config_path}: {error}") from error
    return sections[job_name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="timepoint", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs and queries")
    run_parser = subparsers.add_parser(
        "run", help="run a job with its section of a configuration file"
    )
    run_parser.add_argument("name", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--config", type=Path, required=True, help="TOML file with a section per job"
    )
    query_parser = subparsers.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="QUERY")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    query_parser.add_argument("--output", help="new Parquet folder for the result")
    for subparser in (run_parser, query_parser):
        subparser.add_argument(
            "--master", help="Spark master; leave unset under spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    if args.command == "list":
        for title, registry in (("Jobs", JOBS), ("Queries", QUERIES)):
            print(f"{title}:")
            for name, function in registry.items():
                print(f"  {name:30}{inspect.getdoc(function).splitlines()[0]}")
        return
    if args.command == "run":
        try:
            settings = load_job_settings(args.config, args.name)
        except (OSError, ValueError) as error:
            parser.error(str(error))
        result = JOBS[args.name](get_session(args.master), **settings)
    else:
        result = QUERIES[args.name](get_session(args.master), args.data)
        if args.output is not None:
            result.write.parquet(args.output, mode="errorifexists")
            result = result.sparkSession.read.parquet(args.output)
    if args.show > 0:
        result.show(args.show, truncate=40)
