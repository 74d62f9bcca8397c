"""Command-line interface: ``python -m hourbook JOB SOURCE [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from types import UnionType

from hourbook import jobs
from hourbook.session import build_session
from hourbook.sources.sqlite import read_sqlite_source
from hourbook.streaming.runner import TriggerConfig

_TYPE_PARSERS = {
    date: date.fromisoformat,
    Decimal: Decimal,
    float: float,
    int: int,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 1 if it reports a failed stage, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    job, master, output_path = (
        options.pop(name) for name in ("job", "master", "save_to")
    )
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourbook").setLevel(logging.INFO)

    spark = build_session(master)
    if options["source"].endswith((".db", ".sqlite")):
        options["source"] = read_sqlite_source(spark, options["source"])
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    has_stages = "stage_status" in result_df.columns
    return int(has_stages and not result_df.filter("stage_status = 'failed'").isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourbook", description="Run one of the firm's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="the folder, or SQLite file, with the firm's tables"
        )
        subparser.add_argument("--master", help="where Spark runs, such as local[8]")
        subparser.add_argument(
            "--save-to", help="a new folder for the result, instead of a preview"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter of a supported type, using the job's default."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        default = parameter.default
        flag = f"--{parameter.name.replace('_', '-')}"
        origin = typing.get_origin(param_type)
        if origin in (UnionType, Sequence):
            param_type = typing.get_args(param_type)[0]
        if param_type is TriggerConfig:
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--every", help="keep running at this interval, like '5 minutes'"
            )
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif param_type in _TYPE_PARSERS:
            parser.add_argument(
                flag,
                type=_TYPE_PARSERS[param_type],
                nargs="+" if origin is Sequence else None,
                default=default,
                help="default: %(default)s",
            )
