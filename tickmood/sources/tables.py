"""Time-series tables: the abstract interface and its default implementation, Parquet partitioned by UTC day."""

import secrets
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickmood.functions import times
from tickmood.schemas import LONG, STRING, TableSpec
from tickmood.session import cached, create_empty_df
from tickmood.sources import files

_DAY = "day"
_HOUR = "hour"
_ALL_HOURS = range(24)
_UNPARTITIONED = "all"
_SHARES_PER_FOLDER = 32

_DATA_FILE_GLOB = "part-*"
_SWAP_PREFIX = "_swap-"
_COMMITS = "_commits"
_REPLACED = "_replaced"


class Table(ABC):
    """A table with the schema and key defined by ``spec``. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def create(self) -> "Table":
        """Create the table if it does not exist."""

    @abstractmethod
    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows with a timestamp between ``start`` and ``end``, inclusive."""

    @abstractmethod
    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the rows for the given UTC days (yyyy-MM-dd). The result may include other rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new. Columns outside the table schema are ignored."""

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct day partitions that the rows of ``df`` belong to."""
        return [
            day
            for (day,) in df.select(self._day())
            .distinct()
            .select(col(_DAY).cast(STRING))
            .collect()
        ]

    def append_missing(self, df: DataFrame, max_existing_id: int | None = None) -> None:
        """Append only rows whose keys are not in the table, so an interrupted append is safe to retry.

        If given, ``max_existing_id`` is an upper bound on the stored ids, so rows above it need no key lookup.
        """
        with cached(df):
            self.append(self._missing(df, max_existing_id))

    def highest_id(self) -> int | None:
        """Return the maximum integer key value: 0 if the key has no integer column, or None if the table is empty."""
        return self.read().agg(F.max(self._serial())).first()[0]

    def _missing(self, df: DataFrame, max_existing_id: int | None = None) -> DataFrame:
        """Anti-join ``df`` against only the existing rows in the same days and id range (usually none)."""
        key_cols = list(self.spec.key)
        id_col = self._serial()
        id_ranges_df = df.groupBy(self._day()).agg(
            F.min(id_col).alias("low"), F.max(id_col).alias("high")
        )
        id_ranges = id_ranges_df.withColumn(_DAY, col(_DAY).cast(STRING)).collect()
        id_ranges = [
            id_range
            for id_range in id_ranges
            if max_existing_id is None or id_range.low <= max_existing_id
        ]
        if not id_ranges:
            return df
        days, min_ids, max_ids = zip(*id_ranges)
        existing_df = self.read_days(days).filter(
            id_col.between(min(min_ids), max(max_ids))
        )
        return df.join(existing_df.select(key_cols), key_cols, "left_anti")

    def _serial(self) -> Column:
        return next(
            (
                col(name)
                for name in self.spec.key
                if self.spec.schema[name].dataType == LONG
            ),
            lit(0),
        )

    def _day(self) -> Column:
        return (
            times.utc_day(self.spec.time) if self.spec.time else lit(_UNPARTITIONED)
        ).alias(_DAY)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self.spec.schema.names).to(self.spec.schema)


class ParquetTable(Table):
    """A Parquet table at ``root/<name>``, partitioned by UTC day. A missing table reads as empty.

    A day partition contains bulk-loaded files, hour subpartitions if the table is hourly, and the directories that
    ``commit_replacements`` writes to supersede earlier files.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(spark, spec)
        self.root = root.rstrip("/")
        self.path = f"{self.root}/{spec.name}"

    def create(self) -> "ParquetTable":
        """Create the table if it does not exist. Raise ValueError on unrelated files or a schema mismatch."""
        schema_file = f"{self.path}/_schema"
        expected_schema = self.spec.schema.simpleString()
        if not files.exists(self.spark, schema_file):
            if not all(
                name.startswith((f"{_DAY}=", "_", "."))
                for name in files.list_suffixes(self.spark, self.path, "")
            ):
                raise ValueError(f"{self.path} is not a table")
            files.write_text(self.spark, schema_file, expected_schema)
        elif (
            actual_schema := files.read_text(self.spark, schema_file)
        ) != expected_schema:
            raise ValueError(
                f"{self.path} holds {actual_schema}, not {expected_schema}"
            )
        return self

    def days(self) -> list[str]:
        """List the table's day partitions."""
        return files.list_suffixes(self.spark, self.path, f"{_DAY}=")

    def day_folder(self, day: str) -> str:
        """Return the directory of a day partition."""
        return f"{self.path}/{_DAY}={day}"

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        if start is None and end is None:
            return self.read_days(self.days())
        lower, upper = (
            ts and (times.utc(ts).date().isoformat(), times.utc(ts).hour)
            for ts in (start, end)
        )

        def get_hours_in_range(day: str) -> list[int]:
            return [
                hour
                for hour in _ALL_HOURS
                if (lower or (day, hour)) <= (day, hour) <= (upper or (day, hour))
            ]

        pruned_df = self._read_hours(
            {day: get_hours_in_range(day) for day in self.days()}
        )
        return pruned_df.filter(times.in_time_range(self.spec.time, start, end))

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read exactly the given days. Unlike a partition filter, this avoids listing files in other partitions."""
        return self._read_hours(dict.fromkeys(days, _ALL_HOURS))

    def read_files(self, day: str, file_names: Sequence[str]) -> DataFrame:
        """Read a subset of a day's ``data_files``."""
        return self._scan([f"{self.day_folder(day)}/{name}" for name in file_names])

    def data_files(self, day: str) -> list[str]:
        """List a day's active data files, relative to its partition directory."""
        committed_swaps = self._swaps(day)
        replaced_files = self._replaced_by(day, committed_swaps)
        file_names = (
            name for name in self._all_files(day) if name not in replaced_files
        )
        return [
            name
            for name in file_names
            if not is_swapped_in(name) or name.split("/")[0] in committed_swaps
        ]

    def superseded_files(self) -> list[str]:
        """List the paths of replaced files. They can be deleted once all readers that predate the commit finish."""
        paths = []
        for day in self.days():
            if replaced_files := self._replaced_by(day, self._swaps(day)):
                paths += [
                    f"{self.day_folder(day)}/{name}"
                    for name in self._all_files(day)
                    if name in replaced_files
                ]
        return paths

    def append(self, df: DataFrame) -> None:
        partition_cols = [_DAY, _HOUR] if self.spec.hourly else [_DAY]
        writer = self._writer(self._divided(df, partition_cols), partition_cols)
        # Skip the _SUCCESS marker: a growing table is never complete, so it would waste a file write per batch.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).mode(
            "append"
        ).parquet(self.path)

    def append_missing(self, df: DataFrame, max_existing_id: int | None = None) -> None:
        if self.days():
            super().append_missing(df, max_existing_id)
        else:
            self.append(df)

    def highest_id(self) -> int | None:
        return super().highest_id() if self.days() else None

    def replace(self, df: DataFrame) -> "ParquetTable":
        """Overwrite the whole table with ``df``, which must not read from this table."""
        self.create()._overwrite(df, [_DAY], "static")
        return self.create()

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert ``updates_df``, replacing existing rows with the same key.

        Only the affected hour partitions are rewritten, or whole days if they are not partitioned by hour.
        """
        key_cols = list(self.spec.key)
        hours_by_day = defaultdict(list)
        with cached(updates_df):
            for day, hour in (
                updates_df.select(self._day().cast(STRING), self._hour())
                .distinct()
                .collect()
            ):
                hours_by_day[day].append(hour)
            if not hours_by_day:
                return
            day_level_paths = (
                files.glob_paths(
                    self.spark,
                    self.day_folder(day),
                    _DATA_FILE_GLOB,
                    f"{_SWAP_PREFIX}*",
                )
                for day in hours_by_day
            )
            is_hourly = self.spec.hourly and not any(day_level_paths)
            existing_df = (
                self._read_hours(hours_by_day)
                if is_hourly
                else self.read_days(hours_by_day)
            )
            merged_df = existing_df.join(
                updates_df.select(key_cols), key_cols, "left_anti"
            ).unionByName(self._conform(updates_df))
            self._overwrite(
                merged_df, [_DAY, _HOUR] if is_hourly else [_DAY], "dynamic"
            )

    def _read_hours(self, hours_by_day: Mapping[str, Sequence[int]]) -> DataFrame:
        """Read the given hours of each day. The result may include rows from other hours."""
        paths = []
        has_commits = files.exists(self.spark, f"{self.root}/{_COMMITS}")
        for day in filter(hours_by_day.get, self.days()):
            day_dir = self.day_folder(day)
            if has_commits and self._swaps(day):
                paths += [f"{day_dir}/{name}" for name in self.data_files(day)]
            elif self.spec.hourly and len(hours_by_day[day]) < len(_ALL_HOURS):
                patterns = [
                    _DATA_FILE_GLOB,
                    *(f"{_HOUR}={hour}" for hour in hours_by_day[day]),
                ]
                paths += [
                    f"{day_dir}/{name}"
                    for name in files.glob_paths(self.spark, day_dir, *patterns)
                ]
            else:
                paths.append(day_dir)
        return self._scan(paths)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _all_files(self, day: str) -> list[str]:
        prefixes = ("", f"{_HOUR}=*/", f"{_SWAP_PREFIX}*/")
        return files.glob_paths(
            self.spark,
            self.day_folder(day),
            *(prefix + _DATA_FILE_GLOB for prefix in prefixes),
        )

    def _swaps(self, day: str) -> list[str]:
        swap_dirs = files.glob_paths(
            self.spark, self.day_folder(day), f"{_SWAP_PREFIX}*"
        )
        return [
            name
            for name in swap_dirs
            if files.exists(self.spark, f"{self.root}/{_COMMITS}/{name}")
        ]

    def _replaced_by(self, day: str, swaps: list[str]) -> set[str]:
        manifests = (
            files.read_text(self.spark, f"{self.day_folder(day)}/{name}/{_REPLACED}")
            for name in swaps
        )
        return {name for manifest in manifests for name in manifest.splitlines()}

    def _hour(self) -> Column:
        hour = (
            pmod(times.bucket_number(self.spec.time, times.HOUR), lit(24))
            if self.spec.hourly
            else lit(0)
        )
        return hour.alias(_HOUR)

    @cached_property
    def _day_and_hour(self) -> list[Column]:
        return [self._day(), self._hour()]

    def _divided(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        return self._conform(df).select("*", *self._day_and_hour[: len(partition_cols)])

    def _overwrite(
        self, df: DataFrame, partition_cols: list[str], overwrite_mode: str
    ) -> None:
        """Overwrite with a small number of files per partition, each sorted to allow row group skipping.

        Salting spreads a skewed partition across tasks; AQE then splits or coalesces them to the advisory size.
        """
        salt = pmod(xxhash64(*self.spec.key), lit(_SHARES_PER_FOLDER))
        rebalanced_df = (
            self._divided(df, partition_cols)
            .withColumn("_salt", salt)
            .hint("rebalance", *partition_cols, "_salt")
            .drop("_salt")
        )
        writer = self._writer(
            rebalanced_df.sortWithinPartitions(*partition_cols, *self.spec.key),
            partition_cols,
        )
        writer.option("partitionOverwriteMode", overwrite_mode).mode(
            "overwrite"
        ).parquet(self.path)

    @staticmethod
    def _writer(df: DataFrame, partition_cols: list[str]) -> DataFrameWriter:
        # By default all writes share a staging directory, so a write would also commit files left by a crashed
        # job. A unique attempt id prevents those orphaned files from creating duplicate rows.
        return df.write.partitionBy(partition_cols).option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )


def is_swapped_in(data_file: str) -> bool:
    """Return whether a day's data file was written by ``commit_replacements``."""
    return data_file.startswith(_SWAP_PREFIX)


class PartitionReplacement(NamedTuple):
    """New ``rows`` that supersede the ``replaced`` data files in one ``day`` partition of a ``table``."""

    table: ParquetTable
    day: str
    replaced: Sequence[str]
    rows: DataFrame


def commit_replacements(*replacements: PartitionReplacement) -> None:
    """Atomically commit ``replacements`` to tables in the same store.

    New files are written alongside the old ones and become visible once a single commit marker exists. No file is
    modified or deleted, so appends and active readers are unaffected. Only one job at a time may replace a table's files.
    """
    commit_name = f"{_SWAP_PREFIX}{uuid.uuid4().hex}"
    spark = replacements[0].table.spark
    (root,) = {replacement.table.root for replacement in replacements}
    for table, day, replaced_files, df in replacements:
        swap_dir = f"{table.day_folder(day)}/{commit_name}"
        df.select(table.spec.schema.names).to(table.spec.schema).write.parquet(swap_dir)
        files.write_text(spark, f"{swap_dir}/{_REPLACED}", "\n".join(replaced_files))
    if not all(
        set(replaced_files) <= set(table.data_files(day))
        for table, day, replaced_files, _ in replacements
    ):
        raise RuntimeError(
            "another job has replaced some of the same files meanwhile; nothing was changed"
        )
    files.write_text(spark, f"{root}/{_COMMITS}/{commit_name}", "")
