"""Replay of a stored message log as a stream, batched by original arrival time."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import EPOCH, period_index
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.schemas import LOG_POSITION, MESSAGES_SCHEMA
from quotewell.sources import files
from quotewell.streaming.job import AVAILABLE_NOW, StreamJob

# Messages are small on disk but slow to decode. Limit the rows per file so a batch is decoded in parallel.
_FILE_ROWS = 2**16


def replay(
    log: DataFrame, job: StreamJob, period: timedelta
) -> Iterator[tuple[datetime, datetime | None]]:
    """Stream `log` into `job` with one batch per epoch-aligned arrival period, delivering each record once.

    A record's arrival time is the maximum timestamp in its partition up to its own offset. After each batch
    commits, yield the start of its period and of the next one, if any; the next batch is not released until
    the caller resumes the generator. A later replay into the same job resumes where this one stopped and
    then processes any records appended to the log since.
    """
    spark = job.spark
    replay_dir = f"{job.destination}/replay"
    source_dir = f"{replay_dir}/released"
    files.make_folder(spark, source_dir)
    staging = files.ManagedFolder(spark, replay_dir, "waiting-")
    try:
        # Records come in offset ranges that each span few periods, so they are written without repartitioning.
        pending, released_batches = _with_arrival_time(log, period), files.list_folder(
            spark, source_dir
        )
        if released_batches:
            released = (
                spark.read.schema(MESSAGES_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(source_dir)
            )
            pending = pending.join(released, list(LOG_POSITION), "anti").hint(
                "rebalance", "arrival"
            )
        files.write_parquet(pending, staging.path, ["arrival"], file_rows=_FILE_ROWS)
        arrivals = sorted(
            int(name.split("=")[1])
            for name in files.list_folder(spark, staging.path)
            if "=" in name
        )
        period_starts = [*(EPOCH + arrival * period for arrival in arrivals), None]
        stream = (
            spark.readStream.schema(MESSAGES_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(source_dir)
        )
        if released_batches:
            job.start(stream, trigger=AVAILABLE_NOW).awaitTermination()
            yield EPOCH + int(
                released_batches[-1].split("_")[1]
            ) * period, period_starts[0]
        for i, arrival in enumerate(arrivals):
            staging.hand_over(
                f"arrival={arrival}",
                f"{source_dir}/{len(released_batches) + i:010d}_{arrival}",
            )
            job.start(stream, trigger=AVAILABLE_NOW).awaitTermination()
            yield period_starts[i], period_starts[i + 1]
    finally:
        staging.remove()


def _with_arrival_time(log: DataFrame, period: timedelta) -> DataFrame:
    partitions = Series.by_position(log, ["msg_partition"], "msg_offset", log.count())
    with_arrival = with_running_aggregates(
        partitions, arrival=(F.max, period_index("ts", period))
    )
    is_duplicate = (
        F.lag("msg_offset")
        .over(partitions.within_slice)
        .eqNullSafe(F.col("msg_offset"))
    )
    return (
        with_arrival.withColumn("is_copy", is_duplicate)
        .filter("NOT is_copy")
        .select(*log.columns, "arrival")
    )
