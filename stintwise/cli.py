"""Command-line interface that exposes each job as a subcommand, with arguments derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from stintwise.plans import (
    analysis,
    cleaning,
    exploration,
    forecast,
    live,
    messages,
    models,
    steps,
    store,
    strategy,
    transport,
    weather,
)
from stintwise.runtime import build_session
from stintwise.validation import InputError

_JOB_MODULES = (
    analysis,
    steps,
    transport,
    messages,
    store,
    cleaning,
    exploration,
    strategy,
    weather,
    forecast,
    models,
    live,
)
JOBS: dict[str, Callable] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

_PARAMETER_HELP = {
    "data_dir": "folder that holds the input tables as <name>.parquet",
    "output_dir": "folder for the results; by default a new one under spark.checkpoint.dir",
    "sessions": "file or folder of downloaded session laps",
    "topic": "topic folder, or kafka://host:port/name",
    "store": "store folder, or mongodb://host:port/database.collection",
    "progress": "folder in which the stream records how far it has come",
    "quarantine": "folder for broken messages",
    "every": "keep running, with a batch at this interval, such as '10 seconds'",
    "model": "folder of a saved model",
    "forest_depth": "depth of the trees of the random forest, up to 30",
    "step": f"one of {', '.join(steps.STEPS)}",
    "tables": "folder that holds the calendar, the lists and the weather as <name>.parquet",
    "file_format": "parquet, orc, json or csv",
    "season": "season to load",
    "session_code": "R for races, S for sprints",
    "event": "name of the one event to load",
    "limit": "number of messages to read",
    "lines": "number of messages to print per batch",
    "places": "number of places to report",
    "run_time": "time of the run in epoch seconds",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="stintwise", description="Lap-timing analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="new folder to save the whole result in, as Parquet",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            help_text = _PARAMETER_HELP[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, help=help_text)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                arg_type = int if parameter.annotation is int else str
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stintwise").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    job = JOBS[args.job]
    try:
        result_df = job(
            spark,
            **{
                parameter.name: getattr(args, parameter.name)
                for parameter in _get_job_parameters(job)
            },
        )
    except InputError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        if args.save:
            result_df.write.parquet(args.save)
            result_df = spark.read.parquet(args.save)
        result_df.show(args.show)
    return 0


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]
