"""Build argparse subcommands from function signatures.

A command is a function that takes the Spark session followed by its own arguments. Positional
parameters become positional CLI arguments, and keyword-only parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException

from lapsewatch.session import create_spark_session


def build_parser(
    program: str,
    description: str,
    commands: Sequence[Callable],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Build a parser for the commands. ``options`` maps option names to ``add_argument`` kwargs."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark setting: name=value"
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}",
                    default=parameter.default,
                    required=parameter.default is parameter.empty,
                    **options[parameter.name],
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the selected command. On invalid input, exit with a one-line error and no traceback."""
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    command = arguments.pop("command")
    spark_conf = {
        name: value
        for name, _, value in (s.partition("=") for s in arguments.pop("conf"))
    }
    try:
        command(create_spark_session(spark_conf), **arguments)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"{parser.prog}: {error}") from error
