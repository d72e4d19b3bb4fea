"""Helpers for running jobs concurrently, since a single job on small tables leaves most cores idle."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from quotewell.jobs.catalog import get_all_jobs
from tests.compare import get_physical_plan


class JobRun(NamedTuple):
    rows: pa.Table
    plan: str


@contextmanager
def running(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, int] | None = None,
) -> Iterator[dict[str, Future[JobRun]]]:
    """Submit the job `name` for each selected test in the requesting class, each in its own Spark session."""

    def run_job(name: str) -> JobRun:
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        result_df = get_all_jobs()[name](session, data_dir)
        return JobRun(result_df.toArrow(), get_physical_plan(result_df))

    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with side_by_side(spark, run_job, job_names) as futures:
        yield futures


@contextmanager
def side_by_side(
    spark: SparkSession, work: Callable, cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Run `work` on each case in a pool of four threads and yield the futures keyed by case."""
    # Start the callback server up front. Otherwise each streaming query would try to, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(work, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
