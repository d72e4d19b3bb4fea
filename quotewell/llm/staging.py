"""Staging tables for an operator's intermediate results, kept on shared storage to survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotewell.settings import unless_set
from quotewell.sources.files import ManagedFolder
from quotewell.workspace import get_checkpoint_dir, write_and_reload

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame to a staging table, which is deleted when the context exits.

    Any result needed after the `with` block must be checkpointed inside it.
    """
    staging_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "steps-")
    table_ids = itertools.count()

    def stage(df: DataFrame) -> DataFrame:
        # Shuffle files are never reread once the table is written, so cleanup need not wait for garbage collection.
        with unless_set(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            return write_and_reload(df, f"{staging_dir.path}/{next(table_ids)}")

    try:
        yield stage
    finally:
        staging_dir.remove()
