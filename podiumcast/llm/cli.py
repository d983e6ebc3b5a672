"""Command-line interface for the corpus jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from podiumcast import filesystem
from podiumcast.llm import reports
from podiumcast.scratch import scratch_scope
from podiumcast.session import build_session

log = logging.getLogger(__name__)

JOBS = (
    reports.language_model_scores,
    reports.quality_verdicts,
    reports.secret_findings,
    reports.license_labels,
    reports.near_duplicate_components,
    reports.repeated_passages,
    reports.repeated_substrings,
    reports.contaminated_documents,
    reports.source_mixture,
    reports.token_files,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder with documents.parquet and benchmark.parquet",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the job's result; without it, it is previewed",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit, or local"
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                required=True,
                help="a new folder for the files that the job stores",
            )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    try:
        if args.result and filesystem.exists(spark, args.result):
            raise FileExistsError(f"The result location {args.result} exists already.")
        with scratch_scope(spark):
            result_df = args.job(
                spark, args.source, *([args.output] if "output" in args else [])
            )
            if args.result:
                result_df.write.parquet(args.result)
            else:
                result_df.show(truncate=40)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        log.error("%s", exc)
        return 1
    return 0
