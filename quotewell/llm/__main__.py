"""Command-line entry point for the corpus jobs: `python -m quotewell.llm JOB --data FOLDER`."""

import argparse

from quotewell.cli import run
from quotewell.llm.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quotewell.llm", epilog=f"jobs: {', '.join(JOBS)}"
    )
    run.add_job_subparsers(parser, JOBS)
    args = parser.parse_args(argv)
    args.command(args)


if __name__ == "__main__":
    main()
