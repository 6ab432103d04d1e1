"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lendlake.errors import Refusal
from lendlake.jobs import JOBS, Job
from lendlake.session import get_session
from lendlake.sources.scratch import clear_scratch
from lendlake.sources.tables import Tables
from lendlake.statements import STATEMENTS

COMMANDS: dict[str, Job] = JOBS | {
    statement.__name__: statement for statement in STATEMENTS
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    job = COMMANDS[options.job]
    spark = get_session(dict(setting.split("=", 1) for setting in options.conf))
    try:
        sources = [_open_source(spark, options)] if _accepts_source(job) else []
        result = job(spark, *sources, **get_job_kwargs(job, options))
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=False)
    except Refusal as error:
        raise SystemExit(str(error)) from error
    finally:
        clear_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lendlake", description="Run a job of the lending service."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        if _accepts_source(job):
            _add_source_options(subparser)
        _add_common_options(subparser)
        for parameter, (kind, default) in _get_cli_parameters(job).items():
            if parameter == "run_date":
                # Jobs that accept None resolve the current date themselves.
                default = "today" if kind is date else None
            _add_option(subparser, parameter, kind, default)
    return parser


def get_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed command-line options to the job's keyword arguments."""

    def get_value(name: str, kind: Any) -> Any:
        if dataclasses.is_dataclass(kind):
            return kind(
                *(getattr(options, field.name) for field in dataclasses.fields(kind))
            )
        return getattr(options, name)

    return {
        name: get_value(name, kind)
        for name, (kind, _) in _get_cli_parameters(job).items()
    }


def _accepts_source(job: Job) -> bool:
    return "source" in inspect.signature(job).parameters


def _open_source(spark: SparkSession, options: argparse.Namespace) -> Tables:
    db = Tables.empty(spark) if options.empty else Tables(spark, *options.source)
    return db.with_catalog(options.catalog) if options.catalog else db


def _get_cli_parameters(job: Job) -> dict[str, tuple[Any, Any]]:
    """Return the type and default of each keyword-only parameter that can be set from the CLI."""
    type_hints = get_type_hints(job)
    return {
        name: (type_hints[name], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and DataFrame not in get_args(type_hints[name])
    }


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        action="append",
        help="a folder of tables; of several, the first one counts",
    )
    source_group.add_argument(
        "--empty", action="store_true", help="start from tables without rows"
    )
    parser.add_argument("--catalog", help="a database made by bucket_loan_tables")


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parser.add_argument("--conf", action="append", default=[], help="a Spark key=value")


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if dataclasses.is_dataclass(kind):
        for field, field_type in get_type_hints(kind).items():
            _add_option(parser, field, field_type, getattr(default, field))
        return
    kwargs: dict[str, Any] = {"default": default, "help": "default: %(default)s"}
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    # For a union or sequence, parse the value as the first type argument.
    value_type = next(iter(get_args(kind)), kind)
    if value_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _day if value_type is date else value_type
    if get_origin(kind) is Sequence:
        kwargs["nargs"] = "+"
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
