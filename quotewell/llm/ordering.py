"""Running totals, row numbers and top-k over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotewell.llm.staging import Stage

_RANGES_PER_PARTITION = 4

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, hash_col: str, amount: Column
) -> DataFrame:
    """Add `before`, the sum of `amount` over the preceding rows in the same group, ordered by `hash_col`.

    `hash_col` holds a 64-bit hash, so its high bits split each group into evenly sized ranges. Rows are sorted
    only within a range, and the group-wide window sees just one subtotal per range. `df` is scanned twice.
    """
    range_bits = (
        get_shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION
    ).bit_length()
    bucketed = df.withColumns(
        {"range": F.shiftright(hash_col, 64 - range_bits), "amount": amount}
    )
    range_offsets = (
        bucketed.groupBy(group_col, "range")
        .agg(F.sum("amount").alias("amount"))
        .select(
            group_col,
            "range",
            _exclusive_prefix_sum(Window.partitionBy(group_col).orderBy("range")).alias(
                "range_start"
            ),
        )
    )
    prefix_sum = F.col("range_start") + _exclusive_prefix_sum(
        Window.partitionBy(group_col, "range").orderBy(hash_col)
    )
    return bucketed.join(range_offsets, [group_col, "range"]).select(
        *df.columns, prefix_sum.alias("before")
    )


def numbered(df: DataFrame, order_by: Column, stage: Stage) -> DataFrame:
    """Add `number`, a zero-based global row number in the given sort order."""
    indexed = stage(
        df.orderBy(order_by).withColumn("mark", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("part", F.shiftright("mark", _ROW_BITS))
    partition_offsets = (
        indexed.groupBy("part")
        .agg(F.count("*").alias("amount"))
        .select(
            "part", _exclusive_prefix_sum(Window.orderBy("part")).alias("part_start")
        )
    )
    row_number = F.col("part_start") + F.col("mark") % 2**_ROW_BITS
    return indexed.join(partition_offsets, "part").select(
        *df.columns, row_number.alias("number")
    )


def select_most_frequent(
    df: DataFrame, count_col: str, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the approximate top rows by `count_col`, at most `limit` per group.

    Within a group, every excluded row has less than twice the count of any selected row. The cutoff comes
    from a histogram of the counts, so the rows themselves are neither sorted nor collected.
    """
    binned = df.withColumn(
        "grade",
        F.floor(F.log2(count_col)) * 64 + F.pmod(F.xxhash64(*df.columns), F.lit(64)),
    )
    top_bins = (
        binned.groupBy(*group_cols, "grade")
        .agg(F.count("*").alias("amount"))
        .withColumn(
            "so_far",
            F.sum("amount").over(
                Window.partitionBy(*group_cols).orderBy(F.desc("grade"))
            ),
        )
        .filter(F.col("so_far") <= limit)
    )
    # Each group has at most 64 * 64 bins, which keeps the broadcast small.
    return binned.join(
        F.broadcast(top_bins), [*group_cols, "grade"], "left_semi"
    ).select(*df.columns)


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("amount")
