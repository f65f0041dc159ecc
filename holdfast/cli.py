"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from holdfast.catalog import JOBS, Job
from holdfast.errors import HoldfastError
from holdfast.runtime import build_session

_DESCRIPTION = "Membership retention analytics."


def _get_type_parser(value_type: type) -> Callable[[str], object]:
    return date.fromisoformat if value_type is date else value_type


def _apply_overrides(defaults: object, text: str) -> object:
    """Return a copy of a config dataclass with overrides such as ``trees=100,depth=4`` applied."""
    field_types = {field.name: field.type for field in dataclasses.fields(defaults)}
    try:
        pairs = (override.split("=") for override in text.split(","))
        return dataclasses.replace(
            defaults, **{name: field_types[name](value) for name, value in pairs}
        )
    except (KeyError, ValueError):
        raise argparse.ArgumentTypeError(
            f"use NAME=VALUE,... for {', '.join(field_types)}"
        ) from None


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    default = parameter.default
    value_type = (typing.get_args(annotation) or [annotation])[0]
    kwargs = {
        "type": _get_type_parser(value_type),
        "required": default is parameter.empty,
    }
    if dataclasses.is_dataclass(default):
        kwargs |= {
            "type": partial(_apply_overrides, default),
            "metavar": "NAME=VALUE,...",
        }
    elif typing.get_origin(annotation) is Sequence:
        kwargs["nargs"], default = "+", " ".join(map(str, default))
    if default not in (None, parameter.empty):
        kwargs["help"] = f"default: {default}"
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, default=argparse.SUPPRESS, **kwargs)


def build_parser(
    jobs: dict[str, Job] = JOBS, about: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser("holdfast", description=about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", default=".", help="folder of input tables; default: ."
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] = JOBS,
    about: str = _DESCRIPTION,
) -> int:
    """Run one job, then print the first rows of its result or write all of it to Parquet."""
    options = vars(build_parser(jobs, about).parse_args(argv))
    name = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result_df = jobs[name](build_session(f"holdfast {name}"), **options)
    except HoldfastError as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=60)
    return 0
