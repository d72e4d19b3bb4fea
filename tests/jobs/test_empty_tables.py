"""Test that every job handles empty input tables, as found in a new installation."""

from pathlib import Path

import pytest

from quotewell.jobs.catalog import get_all_jobs
from tests.compare import collect_sorted_rows
from tests.jobs.runs import running
from tests.odd_tables import write_tables

JOB_DOC_LINES = (
    (Path(__file__).parents[2] / "docs" / "jobs.md")
    .read_text(encoding="utf-8")
    .splitlines()
)


def get_documented_columns(job_name):
    [row] = [line for line in JOB_DOC_LINES if line.startswith(f"| `{job_name}` |")]
    return row.split("|")[-2].replace("*", "").strip().split(", ")


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        with running(
            request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
        ) as runs:
            yield runs

    @pytest.mark.parametrize("name", get_all_jobs())
    def test_job_returns_documented_columns_and_no_data(self, runs, name):
        not_found = [("quorlith", False, 0.0, None, None, None)]
        assert collect_sorted_rows(runs[name].result().rows) == (
            not_found if name == "analysis_one_coin" else []
        )
        assert runs[name].result().rows.column_names == get_documented_columns(name)
