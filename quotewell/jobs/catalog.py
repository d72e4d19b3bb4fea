"""Registry of the built-in jobs and their reference SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from quotewell.jobs import (
    collection,
    ingestion,
    learning,
    live,
    markets,
    monitoring,
    replays,
    reports,
    storage,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    collection,
    ingestion,
    storage,
    reports,
    replays,
    live,
    monitoring,
    markets,
    learning,
)

_SQL_DIR = resources.files(__package__) / "sql"


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a DuckDB query over the input tables, replacing each `${other}` with that file as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_sql(match[1])})", template
    )
