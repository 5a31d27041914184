"""CLI for the corpus operators: ``python -m trackcast.llm JOB DATA [--output ...]``."""

import argparse
import inspect
from collections.abc import Sequence

from trackcast.llm import queries
from trackcast.session import build_session
from trackcast.sources.store import write_table

JOBS = (
    queries.approximate_neighbours,
    queries.exact_top_scores,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.duplicate_classes,
    queries.repeated_bytes,
    queries.document_licenses,
    queries.source_mix,
    queries.document_shards,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a data directory and show the first rows of the result."""
    args = _build_parser().parse_args(argv)
    result_df = args.job(build_session(args.master), args.data_dir)
    if args.output:
        result_df = write_table(result_df, f"{args.output}/{args.job.__name__}")
    result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackcast.llm",
        description="Prepare documents for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of documents, labels and embeddings"
        )
        subparser.add_argument("--output", help="the folder to store the result in")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    return parser
