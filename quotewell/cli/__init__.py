"""Command-line interface: `list` the jobs, `run` one, start a `stream`, or `load` prices for the jobs to read."""

import argparse
import logging
from collections.abc import Sequence

from quotewell.cli import leftovers, load, run, stream


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quotewell", description="Coin price ingest and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="show all jobs and what they do").set_defaults(
        command=run.list_jobs
    )
    run.add_arguments(
        subparsers.add_parser("run", help="run one job over a folder of input tables")
    )
    stream.add_arguments(
        subparsers.add_parser("stream", help="start or resume a streaming job")
    )
    load.add_arguments(
        subparsers.add_parser(
            "load", help="add streamed or database prices to the price table"
        )
    )
    leftovers.add_arguments(
        subparsers.add_parser(
            "leftovers", help="list the folders that a stream no longer needs"
        )
    )
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("quotewell").setLevel(logging.INFO)
    options.command(options)
