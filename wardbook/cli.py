"""Command-line interface with one subcommand per job and options generated from its parameters."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.errors import AnalysisException

from wardbook.operators.columns import LayoutError
from wardbook.operators.constraints import ConstraintError
from wardbook.registry import Job, get_all_jobs
from wardbook.session import start_spark

# Errors caused by invalid input or arguments, rather than bugs, are reported without a traceback.
_USER_ERRORS = (
    AnalysisException,
    ConstraintError,
    FileExistsError,
    FileNotFoundError,
    LayoutError,
)


def _get_option_parser(
    parameter: inspect.Parameter,
) -> tuple[str, Callable[[str], object]] | None:
    """Return the metavar and parsing function for a parameter, or None if it cannot be a CLI option."""
    annotation = parameter.annotation
    if typing.get_origin(annotation) is Callable:
        return None
    origin_types = {
        typing.get_origin(hint) or hint
        for hint in (annotation, *typing.get_args(annotation))
    }
    if dataclasses.is_dataclass(annotation):
        return "JSON", lambda text: annotation(**json.loads(text))
    if origin_types & {Mapping, bool}:
        return "JSON", json.loads
    if origin_types & {Collection, Sequence}:
        return "A,B,...", lambda text: text.split(",")
    return ("NUMBER", annotation) if annotation in (int, float) else ("TEXT", str)


def _add_command(subparsers, name: str, job_func: Job) -> None:
    description = inspect.getdoc(job_func)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    _, folder_param, *parameters = inspect.signature(job_func).parameters.values()
    subparser.add_argument("folder", metavar=folder_param.name.upper())
    for parameter in parameters:
        if option_spec := _get_option_parser(parameter):
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                metavar=option_spec[0],
                type=option_spec[1],
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                ),
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="wardbook", description="Load and analyse hospital quality extracts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in jobs.items():
        _add_command(subparsers, name, job_func)

    options = vars(parser.parse_args(argv))
    name, folder, num_rows, output_path = (
        options.pop(key) for key in ("job", "folder", "show", "save")
    )
    try:
        result = jobs[name](start_spark(), folder, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=False)
    except _USER_ERRORS as error:
        parser.exit(1, f"wardbook {name}: {error}\n")
