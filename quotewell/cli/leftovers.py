"""The `leftovers` command, which lists unused directories from earlier stream runs without deleting them."""

import argparse

from quotewell.session import build_session
from quotewell.sources import files
from quotewell.sources.state_table import list_superseded_versions
from quotewell.sources.versions import Version


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_list_unused_paths)
    parser.add_argument(
        "folder",
        help="the destination of a stream that is not running, or one of its tables",
    )


def _list_unused_paths(options: argparse.Namespace) -> None:
    spark = build_session()
    root_dir = options.folder.rstrip("/")
    child_paths = [
        f"{root_dir}/{name}"
        for name in files.list_folder(spark, root_dir)
        if not name.startswith("_")
    ]
    for table_dir in [root_dir, *child_paths]:
        version = Version.newest(spark, table_dir)
        for path in (
            version.unused_folders()
            if version
            else list_superseded_versions(spark, table_dir)
        ):
            print(path)
