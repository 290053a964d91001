"""Command-line interface: ``python -m shelfcast JOB --source FOLDER [--target FOLDER]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from typing import get_args, get_origin

from shelfcast.jobs import JOBS
from shelfcast.session import build_session, local_session
from shelfcast.settings import Settings


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(arg_type) is tuple:
        kwargs = {"type": get_args(arg_type)[0], "nargs": "*"}
    else:
        kwargs = {
            "type": date.fromisoformat if date in get_args(arg_type) else arg_type
        }
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Run a sales forecasting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--source", required=True, help="input folder, or catalog:DATABASE"
        )
        command.add_argument(
            "--output", help="new folder for the result, which is else shown"
        )
        command.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "target":
                command.add_argument(
                    "--target", help="folder for the tables that the job keeps"
                )
            elif parameter.name == "settings":
                for setting in fields(Settings):
                    _add_option(command, setting.name, setting.type, setting.default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    cores = options.pop("cores")
    if "settings" in inspect.signature(job).parameters:
        settings_kwargs = {
            setting.name: options.pop(setting.name) for setting in fields(Settings)
        }
        try:
            options["settings"] = Settings(**settings_kwargs)
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    result_df = job(local_session(cores) if cores else build_session(), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
