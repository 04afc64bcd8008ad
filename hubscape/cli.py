"""Command-line interface: ``python -m hubscape JOB DATA_DIR [options]``. Job parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from hubscape.catalog import discover_jobs
from hubscape.functions.geo import TravelModel
from hubscape.session import build_session
from hubscape.sources.outputs import Output

_OPTION_TYPES = {bool: bool, int: int, float: float, str: str, str | None: str}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hubscape", description="Delivery demand and robot hub analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("%", "%%")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--output-dir", help="folder for the result and the job's other outputs"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="Spark setting, as KEY=VALUE",
        )
        command.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="result rows to print (default: 10)",
        )
        for option, (option_type, default) in _get_job_options(job).items():
            flag = "--" + option.replace("_", "-")
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if option_type is bool
                else {"type": option_type}
            )
            command.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job, write its result if an output directory is given, and print the first rows."""
    jobs = jobs or discover_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "travel" in parameters:
        try:
            job_kwargs["travel"] = TravelModel(
                *(getattr(args, field.name) for field in fields(TravelModel))
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hubscape").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = job(spark, **job_kwargs)
    if args.output_dir:
        result = Output(spark, args.output_dir)["results"][args.job].write_table(result)
    result.show(args.show, truncate=40)


def _get_job_options(job: Callable) -> dict[str, tuple[type, object]]:
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is TravelModel:
            options |= {
                field.name: (float, field.default) for field in fields(TravelModel)
            }
        elif (
            name not in ("data_dir", "output_dir")
            and parameter.annotation in _OPTION_TYPES
        ):
            options[name] = (_OPTION_TYPES[parameter.annotation], parameter.default)
    return options


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
