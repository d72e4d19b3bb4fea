"""A Parquet event table with a unique key that supports streaming inserts and upserts.

A load is one micro-batch of one stream. It reads only the files that overlap its time range, rewrites only
those containing changed keys, and is idempotent regardless of where a previous attempt failed. Size-tiered
compaction limits each day partition to a few dozen small files, regardless of the number of loads.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import utc_date
from quotewell.schemas import column_names
from quotewell.sources.spans import Span
from quotewell.sources.versions import DataFile, Version, VersionWriter, folder_of
from quotewell.workspace import checkpoint_dataframe

# Takes a key's stored and incoming values as structs and returns the values to keep.
ConflictResolver = Callable[[Column, Column], Column]

# Files below _FULL_ROWS are small. A size tier is compacted once it has files from _MERGED_AT_ONCE writes.
_FULL_ROWS = 2**20
_MERGED_AT_ONCE = 8

# Write parallelism: a load uses one core per this many rows.
_ROWS_PER_CORE = 2**16

# Late data spreads a load over many time ranges. Merge them into at most this many to filter stored rows.
_MAX_FILTER_RANGES = 4


class KeyedTable:
    """A table of `schema`, unique by `key`. `time` names a non-null timestamp column that is immutable per key.

    If `null_keys` is False, incoming keys must not contain nulls. Rows already partitioned by the key can
    then be joined to the stored rows without another shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str = "ts",
        null_keys: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.time = time
        self._equals = "<=>" if null_keys else "="
        self._columns = column_names(schema)
        self._writer = VersionWriter(spark, path)

    def read(self, span: Span | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to `span`. Later writes do not affect it."""
        return self._within(self._version(), span).select(*self._columns)

    def read_added(self, load_id: str, span: Span | None = None) -> DataFrame:
        """Return the rows whose keys were inserted by the given load."""
        return (
            self._within(self._version(), span)
            .filter(F.col("added_by") == load_id)
            .select(*self._columns)
        )

    def is_empty(self) -> bool:
        return not self._version().listings

    def has_finished(self, load_id: str) -> bool:
        return load_id in self._version().loads

    def last_load(self) -> str | None:
        return next(reversed(self._version().loads), None)

    def last_day(self) -> int | None:
        """Return the epoch day of the latest row."""
        return max(self._version().listings, default=None)

    def insert(
        self,
        rows: DataFrame,
        load_id: str,
        span: Span | None = None,
        n_rows: int | None = None,
    ) -> int:
        """Insert the rows whose keys are not yet in the table and return the inserted count.

        `rows` must be unique by key. `span` must cover their timestamps; if omitted, the full table is scanned.
        Pass `n_rows`, if known, to avoid sampling the input.
        """
        version = self._version()
        if load_id not in version.loads:
            new_rows = rows.alias("new").join(
                self._within(version, span).alias("old"), self._same_key(), "anti"
            )
            inserts = new_rows.withColumns(
                {"added_by": F.lit(load_id), "fresh": F.lit(True)}
            )
            version = self._load(version, inserts, n_rows, [], load_id)
        return version.loads[load_id]

    def upsert(
        self,
        rows: DataFrame,
        load_id: str,
        span: Span | None = None,
        resolve: ConflictResolver = lambda stored, incoming: incoming,
        remove: Column | bool = False,
    ) -> int:
        """Insert new keys, update existing keys using `resolve`, and delete the keys of rows matching `remove`."""
        version = self._version()
        if load_id in version.loads:
            return version.loads[load_id]
        candidate_files = version.files_within(span)
        if not candidate_files:
            return self.insert(
                checkpoint_dataframe(
                    rows.filter(~F.lit(remove)).select(*self._columns)
                ),
                load_id,
                span,
            )
        stored = self._within(
            version,
            span and Span.covering(span.ranges, _MAX_FILTER_RANGES),
            candidate_files,
        )
        changes = checkpoint_dataframe(
            self._changes(
                rows.withColumn("_gone", F.lit(remove)), stored, load_id, resolve
            )
        )
        change_counts = dict(changes.groupBy("file").count().collect())
        affected_files = [file for file in candidate_files if file.tag in change_counts]
        unchanged = (
            self._within(version, None, affected_files)
            .alias("old")
            .join(changes.alias("new"), self._same_key(), "anti")
        )
        # Recently changed rows often change again, so write them to separate files.
        upserts = changes.filter("NOT _gone").withColumn("fresh", F.lit(True))
        rewritten = upserts.unionByName(
            unchanged.withColumn("fresh", F.lit(False)), allowMissingColumns=True
        )
        n_rows = change_counts.get(None, 0) + sum(
            file.n_rows for file in affected_files
        )
        return self._load(version, rewritten, n_rows, affected_files, load_id).loads[
            load_id
        ]

    def compact(self, span: Span | None = None) -> None:
        """Compact the small files in every day partition, or only in those that overlap `span`."""
        version = self._version()
        small_files_by_day = [
            _filter_small_files(version.files_of(day))
            for day in version.days_within(span)
        ]
        self._merge(
            version,
            [
                file
                for day_files in small_files_by_day
                if len(day_files) > 1
                for file in day_files
            ],
        )

    def _changes(
        self,
        rows: DataFrame,
        stored: DataFrame,
        load_id: str,
        resolve: ConflictResolver,
    ) -> DataFrame:
        """Return the inserts, updates and deletes, each with the `file` containing its key (null for inserts)."""
        value_columns = [name for name in self._columns if name not in self.key]
        old, new = (
            F.struct(*(f"{side}.{name}" for name in value_columns))
            for side in ("old", "new")
        )
        is_new = F.isnull("old.file")
        is_deleted = F.col("_gone")
        joined = rows.alias("new").join(stored.alias("old"), self._same_key(), "left")
        changed = joined.withColumn(
            "_values", F.when(is_new, new).otherwise(resolve(old, new))
        ).filter(
            F.when(is_new, ~is_deleted).otherwise(
                is_deleted | ~old.eqNullSafe(F.col("_values"))
            )
        )
        added_by = F.coalesce("old.added_by", F.lit(load_id)).alias("added_by")
        return changed.select(
            *(f"new.{name}" for name in self.key),
            "_values.*",
            is_deleted,
            added_by,
            "old.file",
        )

    def _load(
        self,
        base_version: Version,
        rows: DataFrame,
        n_rows: int | None,
        replaced: list[DataFile],
        load_id: str,
    ) -> Version:
        n_tasks = None
        if n_rows is not None:
            n_cores = min(
                self.spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_CORE
            )
            n_tasks = max(_get_target_file_count(n_rows), n_cores)
        new_files, n_inserted = (
            self._write(rows, n_tasks, load_id) if n_rows != 0 else ([], 0)
        )
        version = self._writer.commit(
            base_version, new_files, replaced, {load_id: n_inserted}
        )
        self._merge(
            version,
            [
                file
                for day in {new_file.day for new_file in new_files}
                for file in _select_compaction_candidates(version.files_of(day))
            ],
        )
        return version

    def _merge(self, version: Version, small: list[DataFile]) -> None:
        if small:
            rows = self._within(version, None, small).withColumn("fresh", F.lit(False))
            compacted_files, _ = self._write(
                rows, _get_target_file_count(sum(file.n_rows for file in small))
            )
            self._writer.commit(version, compacted_files, small, {})

    def _write(
        self, rows: DataFrame, n_tasks: int | None, load_id: str = ""
    ) -> tuple[list[DataFile], int]:
        """Write rows range-partitioned by time. Return the files and the number of keys inserted by the load."""
        partition_columns = ["day", "fresh"]
        repartition_args = [] if n_tasks is None else [n_tasks]
        partitioned = (
            rows.select(
                *self._columns, "added_by", utc_date(self.time).alias("day"), "fresh"
            )
            .repartitionByRange(
                *repartition_args, *partition_columns, self.time, F.hash(*self.key)
            )
            .sortWithinPartitions(*partition_columns, self.time)
        )
        ts_micros = F.unix_micros(self.time)
        aggregations = (
            F.min(ts_micros),
            F.max(ts_micros),
            F.count("*"),
            F.count_if(F.col("added_by") == load_id),
        )
        file_stats = self._writer.write(
            partitioned, partition_columns, *aggregations
        ).collect()
        return [DataFile(*stats[:-1]) for stats in file_stats], sum(
            stats[-1] for stats in file_stats
        )

    def _within(
        self, version: Version, span: Span | None, files: list[DataFile] | None = None
    ) -> DataFrame:
        rows = version.scan(
            version.files_within(span) if files is None else files,
            f"{self.schema}, added_by string",
        )
        return (rows if span is None else rows.filter(span.holds(self.time))).select(
            *self._columns, "added_by", "file"
        )

    def _version(self) -> Version:
        return Version.newest(self.spark, self.path)

    def _same_key(self) -> Column:
        return F.expr(
            " AND ".join(f"new.{name} {self._equals} old.{name}" for name in self.key)
        )


def _get_target_file_count(n_rows: int) -> int:
    return max(n_rows // (2 * _FULL_ROWS), 1)


def _filter_small_files(files: list[DataFile]) -> list[DataFile]:
    return [file for file in files if file.n_rows < _FULL_ROWS]


def _select_compaction_candidates(files: list[DataFile]) -> list[DataFile]:
    """Return the small files in size tiers with enough writes, so each row is compacted only once per tier."""
    tier_by_file = {
        file: int(math.log(file.n_rows, _MERGED_AT_ONCE))
        for file in _filter_small_files(files)
    }
    write_tiers = [
        tier
        for tier, _ in {
            (tier, folder_of(file.name)) for file, tier in tier_by_file.items()
        }
    ]
    return [
        file
        for file, tier in tier_by_file.items()
        if write_tiers.count(tier) >= _MERGED_AT_ONCE
    ]
