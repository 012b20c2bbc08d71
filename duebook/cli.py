"""Run any batch job from the command line. Job parameters are exposed as CLI options."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from duebook.plans.catalog import JOBS, STEPS, Job
from duebook.plans.rules import ReportRules
from duebook.session import build_session

# Salts are read only from the environment, because CLI arguments are visible to all users on a host.
_SECRET_PARAMS = ("salt", "next_salt")
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "*"},
    Sequence[int]: {"type": int, "nargs": "*"},
    Sequence[str]: {"nargs": "*"},
    str: {},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the daily report steps under ``trace``."""
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    job_subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_command(job_subparsers, name, job)
    trace_parser = job_subparsers.add_parser(
        "trace", help="Show one intermediate result of the daily reports."
    )
    step_subparsers = trace_parser.add_subparsers(required=True, metavar="STEP")
    for name, step in STEPS.items():
        _add_command(step_subparsers, name, step)
    return parser


def _add_command(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(job=job)
    _add_options(parser, job)
    parser.add_argument("--where", help="a SQL condition on the result's rows")
    parser.add_argument(
        "--save", help="a new folder to write the result to, as Parquet"
    )


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter in inspect.signature(func).parameters.values():
        accepted_types = typing.get_args(parameter.annotation | None)
        arg_type = next(
            (t for t in _ARGPARSE_KWARGS_BY_TYPE if t in accepted_types), None
        )
        if ReportRules in accepted_types:
            _add_options(parser, ReportRules)
        elif arg_type is not None and parameter.name not in _SECRET_PARAMS:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[arg_type],
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write the result to Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    condition = options.pop("where")
    output_path = options.pop("save")
    rule_names = [
        field.name for field in dataclasses.fields(ReportRules) if field.name in options
    ]
    if "rules" in inspect.signature(job).parameters:
        options["rules"] = ReportRules(
            **{name: options.pop(name) for name in rule_names}
        )
    result_df = job(build_session(f"duebook {job.__name__}"), **options)
    if condition:
        result_df = result_df.filter(condition)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
