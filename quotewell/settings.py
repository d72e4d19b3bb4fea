"""Size limits that can be tuned per cluster through the Spark configuration."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of rows per key that a single task sorts or joins.
TASK_ROWS = Setting("spark.quotewell.taskRows", 2_000_000)

# Maximum measured size for the broadcast side of a join.
BROADCAST_BYTES = Setting("spark.quotewell.broadcastBytes", 64 * 2**20)

# Maximum input size per micro-batch for a file stream.
BATCH_BYTES = Setting("spark.quotewell.batchBytes", 8 * 2**30)

# Number of subsequent writes for which a version of a stream's keyed table remains readable.
RETAINED_VERSIONS = Setting("spark.quotewell.keptVersions", 32)

# Maximum number of labelled examples used to train a direction model.
TRAINING_EXAMPLES = Setting("spark.quotewell.trainingExamples", 200_000)

_lock = threading.Lock()
_ref_counts: Counter[tuple[int, str]] = Counter()


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session config key unless it is already set.

    Contexts may overlap across threads. They are reference counted, and the key is unset when the last one exits.
    """
    ref_key = spark._jsparkSession.hashCode(), key
    with _lock:
        is_managed = _ref_counts[ref_key] > 0 or spark.conf.get(key, None) is None
        if is_managed:
            _ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            _ref_counts[ref_key] -= is_managed
            if not _ref_counts[ref_key]:
                del _ref_counts[ref_key]
                if is_managed:
                    spark.conf.unset(key)
