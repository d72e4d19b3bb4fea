"""Read and write folders of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from quotewell.settings import BATCH_BYTES

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def write_records(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder as JSON Lines, including null fields."""
    df.write.options(ignoreNullFields=False, **_TIMESTAMP_OPTIONS).json(path)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read records with an explicit schema. Malformed records raise an error instead of producing null rows."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_TIMESTAMP_OPTIONS)
        .json(path)
    )


def stream_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream records from files arriving in `path`, with the same parsing rules as `read_records`."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BATCH_BYTES.of(spark)
    )
    return reader.options(mode="FAILFAST", **_TIMESTAMP_OPTIONS).json(path)
