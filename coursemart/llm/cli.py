"""Command-line interface for the corpus jobs: list them, or run one and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coursemart.llm import jobs
from coursemart.session import build_session
from coursemart.sources.files import Location

JOBS = (
    jobs.url_verdicts,
    jobs.languages,
    jobs.quality_scores,
    jobs.backoff_scores,
    jobs.exact_copy_groups,
    jobs.near_copy_groups,
    jobs.deduplicated_lines,
    jobs.repeated_passages,
    jobs.benchmark_overlaps,
    jobs.piece_ids,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coursemart.llm", description="Run one job on a text corpus."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "source",
            help="the folder with documents.parquet, pages.parquet and benchmark.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in `argv`. If the output folder already exists, fail fast and leave it unchanged."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    spark = spark or build_session()
    if Location(spark, arguments.output).exists():
        parser.error(f"{arguments.output} exists already")
    arguments.job(spark, arguments.source).write.parquet(arguments.output)
