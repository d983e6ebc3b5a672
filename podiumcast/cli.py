"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from podiumcast import filesystem
from podiumcast.jobs import JOBS, JOBS_BY_TOPIC
from podiumcast.model.settings import BoostingSettings
from podiumcast.scratch import scratch_scope
from podiumcast.session import build_session
from podiumcast.sources.sinks import write_csv, write_parquet
from podiumcast.sources.tables import SCHEMAS, locate_tables

log = logging.getLogger(__name__)

_WRITERS = {"parquet": write_parquet, "csv": write_csv}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _table_location(text: str) -> tuple[str, str]:
    name, path = _assignment(text)
    if name not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"{name!r} is none of {', '.join(SCHEMAS)}")
    return name, path


def _get_job_options(job: Callable) -> dict[str, object]:
    """Map a job's parameters to their defaults, skipping the leading session and source parameters."""
    return {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "output":
        parser.add_argument(
            flag, required=True, help="folder for the tables that the job stores"
        )
    elif isinstance(default, BoostingSettings):
        for setting, value in asdict(default).items():
            _add_option(parser, setting, value)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", default=default)
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _format_job_overview() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            f"\n{topic}:",
            *[f"  {job.__name__:30}{job.__doc__.splitlines()[0]}" for job in jobs],
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    repeatable = {"action": "append", "default": []}
    common.add_argument(
        "--source", help="folder that holds <table>.parquet for each input table"
    )
    common.add_argument(
        "--table",
        type=_table_location,
        metavar="NAME=PATH",
        help="location of one input table",
        **repeatable,
    )
    common.add_argument(
        "--result",
        help="a new folder for the job's result; without it, it is previewed",
    )
    common.add_argument("--result-format", choices=_WRITERS, default="parquet")
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common.add_argument(
        "--conf",
        type=_assignment,
        metavar="KEY=VALUE",
        help="a Spark setting",
        **repeatable,
    )

    help_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="podiumcast", epilog=_format_job_overview(), **help_kwargs
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="one of the jobs below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), parents=[common], **help_kwargs
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed command-line arguments."""
    values = dict(vars(args))
    options = _get_job_options(JOBS[args.job])
    if "settings" in options:
        values["settings"] = BoostingSettings(
            *[values[field.name] for field in fields(BoostingSettings)]
        )
    return {name: values[name] for name in options}


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if not args.source and not args.table and not getattr(args, "features", None):
        parser.error("give --source, or --table for each input of the job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("podiumcast").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    source = {**(locate_tables(args.source) if args.source else {}), **dict(args.table)}
    try:
        if args.result and filesystem.exists(spark, args.result):
            raise FileExistsError(f"The result location {args.result} exists already.")
        with scratch_scope(spark):
            result_df = JOBS[args.job](spark, source, **build_job_kwargs(args))
            if args.result:
                _WRITERS[args.result_format](result_df, args.result)
            else:
                result_df.show(truncate=40)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        log.error("%s", exc)
        return 1
    return 0
