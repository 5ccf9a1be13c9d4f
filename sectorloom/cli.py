"""Run any job from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sectorloom import catalog
from sectorloom.session import get_session
from sectorloom.sources.store import TableStore


def parse_job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs; ``name.field=value`` overrides a dataclass field.

    Values are parsed as JSON, falling back to plain strings.
    """
    defaults = _get_job_defaults(job)
    job_kwargs = {}
    for assignment in assignments:
        key, separator, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if not separator or name not in defaults:
            raise ValueError(
                f"{assignment!r} is not NAME=VALUE with a NAME among {[*defaults]}"
            )
        value = _parse_value(raw_value)
        if field:
            value = dataclasses.replace(
                job_kwargs.get(name, defaults[name]), **{field: value}
            )
        job_kwargs[name] = value
    return job_kwargs


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.name not in ("spark", "data_dir", "output")
    }


def _format_defaults(defaults: dict[str, object], prefix: str = "") -> str:
    return ", ".join(
        (
            _format_defaults(dataclasses.asdict(value), f"{name}.")
            if dataclasses.is_dataclass(value)
            else f"{prefix}{name}={json.dumps(value)}"
        )
        for name, value in defaults.items()
    )


def _parse_value(raw_value: str) -> object:
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
    return tuple(value) if isinstance(value, list) else value


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectorloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        job_parser = subparsers.add_parser(
            name, help=catalog.summary(job), description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        job_parser.add_argument(
            "--output", help="the folder for saved tables, and for the result"
        )
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        job_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"change a default: {_format_defaults(_get_job_defaults(job)) or 'this job has none'}",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run a job and show its first rows. With ``--output``, save all rows as ``result``."""
    jobs = jobs or catalog.get_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = args.output

    spark = get_session(args.master)
    result_df = job(spark, args.data, **job_kwargs)
    if args.output:
        result_df = TableStore(spark, args.output).save("result", result_df)
    result_df.show()
