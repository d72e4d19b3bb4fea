"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import pytest

from quotewell.jobs.catalog import get_all_jobs, has_sql, load_sql
from quotewell.settings import BROADCAST_BYTES, TASK_ROWS
from tests.compare import assert_same_table, run_sql
from tests.jobs.runs import running

pytestmark = pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if has_sql(name)]
)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, data_dir):
        with running(request, spark, data_dir) as runs:
            yield runs

    def test_job_matches_reference_sql(self, runs, data_dir, name):
        assert_same_table(runs[name].result().rows, run_sql(data_dir, load_sql(name)))


class TestOnEdgeCasesWithLargeTablePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, odd_dir):
        large_table_conf = {
            TASK_ROWS.key: 60,
            BROADCAST_BYTES.key: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with running(request, spark, odd_dir, large_table_conf) as runs:
            yield runs

    def test_job_matches_reference_sql(self, runs, odd_dir, name):
        (rows, plan), expected = runs[name].result(), run_sql(odd_dir, load_sql(name))
        assert expected.num_rows > 0
        assert_same_table(rows, expected)
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
