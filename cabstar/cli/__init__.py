"""Run data lake jobs from the command line. A failed job exits with a non-zero status."""

import argparse
import logging
from collections.abc import Sequence

from cabstar.cli.commands import COMMANDS
from cabstar.cli.context import OPTIONS, Context
from cabstar.errors import JobError
from cabstar.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, required, optional) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in ("--lake", *required):
            if isinstance(option, str):
                command.add_argument(option, required=True, **OPTIONS[option])
            else:
                command.add_argument(
                    "name", choices=option, metavar="NAME", help=", ".join(option)
                )
        for option in (*optional, "--subject"):
            command.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstar").setLevel(logging.INFO)
    try:
        options.action(Context(build_session(f"cabstar {options.command}"), options))
    except JobError as error:
        raise SystemExit(f"cabstar {options.command}: {error}") from error
