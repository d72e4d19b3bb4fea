"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotewell.settings import unless_set

_TABLE_MARKER = "_quotewell_table"
_COMPLETE_MARKER = "_complete"
_TIMESTAMP_ENCODING = "spark.sql.parquet.outputTimestampType"


class ManagedFolder:
    """A uniquely named folder created by this object. The library only deletes folders created this way."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.spark = spark
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def mark_complete(self) -> None:
        make_folder(self.spark, f"{self.path}/{_COMPLETE_MARKER}")

    def hand_over(self, child: str, path: str) -> None:
        """Atomically move `child` from this folder to `path`, which must not already exist."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, path)
        make_folder(self.spark, hadoop_path.getParent().toString())
        if fs.exists(hadoop_path) or not fs.rename(
            _resolve_hadoop_path(self.spark, f"{self.path}/{child}")[1], hadoop_path
        ):
            raise OSError(f"could not publish {path}")

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def find_latest_complete_folder(spark: SparkSession, parent: str) -> str | None:
    """Return the lexicographically last folder name in `parent` with a completion marker, or None."""
    names = reversed(list_folder(spark, parent))
    return next(
        (
            name
            for name in names
            if exists(spark, f"{parent}/{name}/{_COMPLETE_MARKER}")
        ),
        None,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make the folder {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    decoder = getattr(spark._jvm, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = getattr(spark._jvm, "java.io.BufferedReader")(decoder)
    try:
        return reader.readLine()
    finally:
        reader.close()


def claim_table(spark: SparkSession, path: str) -> None:
    """Mark a new or empty folder as a table owned by this library. Raise if it is non-empty and unmarked.

    Partitions are only overwritten in marked folders, so an incorrect path cannot destroy unrelated data.
    """
    marker = f"{path}/{_TABLE_MARKER}"
    if exists(spark, marker):
        return
    if list_folder(spark, path):
        raise FileExistsError(
            f"{path} already holds data that this library did not write"
        )
    make_folder(spark, marker)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
    file_rows: int | None = None,
) -> None:
    """Append `rows` to a table, or overwrite the partitions they belong to if `replace` is set.

    With `replace` and no `partition_by`, `path` must be a single partition of a table marked by `claim_table`.
    An empty DataFrame then clears that partition. `file_rows` limits the number of rows per output file.
    """
    table_path, _, partition_dir = path.rpartition("/")
    is_partition = "=" in partition_dir and exists(
        rows.sparkSession, f"{table_path}/{_TABLE_MARKER}"
    )
    if replace and not (partition_by or is_partition):
        raise ValueError("only partitions can be replaced, never a whole table")
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    # With the default attempt ID, the commit would also include files left behind by a killed writer.
    writer = writer.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    if file_rows:
        writer = writer.option("maxRecordsPerFile", file_rows)
    # The default timestamp encoding has no statistics, which prevents row group skipping for time filters.
    with unless_set(rows.sparkSession, _TIMESTAMP_ENCODING, "TIMESTAMP_MICROS"):
        writer.mode("overwrite" if replace else "append").parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
