"""Command-line entry point for the corpus operators: `python -m martwright.llm`."""

import sys
from argparse import ArgumentParser

from martwright import cli
from martwright.llm import commands, queries


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright.llm", description="Preparing training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (commands, queries):
        cli.add_commands(subparsers.add_parser, module)
    return parser


if __name__ == "__main__":
    sys.exit(cli.main(parser=build_parser()))
