"""CLI entry point for `python -m quotewell` and spark-submit."""

from quotewell.cli import main

if __name__ == "__main__":
    main()
