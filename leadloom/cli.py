"""Run a job from the command line."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import SparkSession

from leadloom.catalog import register_store
from leadloom.jobs import all_jobs, summary
from leadloom.run import Run
from leadloom.session import build_session, scratch_scope
from leadloom.sinks.folders import Location
from leadloom.sinks.retention import find_removable_folders
from leadloom.sinks.store import Store

OUTPUTS, SQL = "outputs", "sql"


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, trying the value as JSON, then as an ISO date, and falling back to a string."""
    name, _, value = text.partition("=")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="leadloom",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {summary(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    commands_help = f"'{OUTPUTS}' to list the folders written so far, or '{SQL}' to query the tables by name"
    add(
        "job",
        choices=[*jobs, OUTPUTS, SQL],
        metavar="JOB",
        help=f"a job, {commands_help}",
    )
    add("--query", default="SHOW VIEWS", help=f"the statement for '{SQL}'")
    add(
        "--inputs",
        help="the folder with the registries and any landed pages or inherited tables",
    )
    add(
        "--output",
        required=True,
        help="the folder below which tables, exports and progress are kept",
    )
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="now if left out; repeat a stopped run's time to resume it",
    )
    add(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    add(
        "--client",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="makes the client of a fetch",
    )
    add(
        "--replay",
        action="store_true",
        help="answer a fetch from the input recorded_responses instead",
    )
    add(
        "--save",
        action="store_true",
        help="store the job's result as Parquet below the output folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    add("--master", help="the Spark master, unless spark-submit names it")
    return parser


def _list_outputs(spark: SparkSession, output: str) -> None:
    """Print each table or export directory with its state: current, held by a reader, superseded or uncommitted."""
    store = Store(spark, output)
    for folder in store.folders():
        removable_paths = find_removable_folders(store, folder)
        paths_by_state = {
            "current": folder.current_paths(),
            "held": [
                path for path in folder.superseded() if path not in removable_paths
            ],
            "superseded": removable_paths,
            "unfinished": [commit.path for commit in folder.unfinished()],
        }
        for state, paths in paths_by_state.items():
            for path in filter(lambda path: Location(spark, path).exists(), paths):
                print(folder.name, state, path, sep="\t")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == OUTPUTS:
        _list_outputs(build_session(args.master), args.output)
        return
    if args.job == SQL:
        register_store(spark := build_session(args.master), args.output)
        spark.sql(args.query).show(args.show, truncate=False)
        return
    if args.inputs is None:
        parser.error(f"{args.job} needs --inputs")
    job = all_jobs()[args.job]
    options = dict(args.option)
    if (
        "project_ids" in inspect.signature(job).parameters
        and "project_ids" not in options
    ):
        parser.error(f"{args.job} needs --option project_ids=[...]")
    if "connect" in inspect.signature(job).parameters:
        if args.client is None and not args.replay:
            parser.error(f"{args.job} needs --client or --replay")
        options["connect"] = args.client
    run_time = args.run_time or datetime.now().replace(microsecond=0)
    run = Run(build_session(args.master), args.inputs, args.output, run_time)
    print(f"{args.job} with --run-time {run.time.isoformat()}")

    with scratch_scope():
        result = job(
            run.spark, run.data_dir, output=run.output, run_time=run.time, **options
        )
        if args.save:
            with run.folder(f"result_of_{args.job}").writing(
                run.label("result")
            ) as path:
                result.write.parquet(path)
            print(f"saved to {path}")
            result = run.spark.read.parquet(path)
        if args.show:
            result.show(args.show)
