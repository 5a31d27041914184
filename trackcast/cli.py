"""Command-line interface: ``trackcast JOB SOURCE [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from trackcast.jobs import discover_jobs
from trackcast.plans.features.labels import LABEL_POLICIES
from trackcast.session import build_session
from trackcast.sources.store import write_table
from trackcast.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    job = args.job
    parameters = inspect.signature(args.job).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if "pace" in parameters:
        options["pace"] = Pace(args.interval, args.files_per_batch)

    result = job(build_session(args.master), **options)
    if args.output and "output" not in parameters:
        result = write_table(result, f"{args.output}/{job.__name__}")
    result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackcast", description="Explain and predict the popularity of songs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    command.set_defaults(job=job)
    command.add_argument(
        "source", help="a data folder, or a catalogue as Parquet or CSV"
    )
    parameters = inspect.signature(job).parameters
    for name in parameters:
        if name.endswith("_path"):
            command.add_argument(name, help="where an earlier job saved it")
    if "label_policy" in parameters:
        command.add_argument(
            "--label-policy",
            choices=LABEL_POLICIES,
            default=parameters["label_policy"].default,
            help="what to do with a popularity of 0",
        )
    if "pace" in parameters:
        command.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
        command.add_argument(
            "--files-per-batch", type=int, help="at most this many files at once"
        )
    command.add_argument("--output", help="the folder for the job's tables and models")
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    command.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
