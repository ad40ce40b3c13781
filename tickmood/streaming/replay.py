"""Replay archived rows to a streaming job in their original order, one chunk at a time."""

import math
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    percentile_approx,
    pmod,
    size,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions import times
from tickmood.schemas import TIMESTAMP
from tickmood.session import run_concurrently
from tickmood.sources import files
from tickmood.sources.topics import FolderTopic, read_parquet_stream
from tickmood.streaming.batches import await_queries

# Each chunk becomes one cached micro-batch, so its size limit scales with the cluster.
_MAX_ROWS_PER_CORE = 2_000_000
_MAX_BYTES_PER_CORE = 128 << 20
_MIN_ROWS_PER_FILE = 2_500


class Replay:
    """Copies ``archive_df``, unchanged, into a ``landing_dir`` that a stream reads.

    A file source processes files in arrival order, regardless of content. Delivering consecutive ranges of the
    ``order`` column preserves that order across batches. All chunks are staged in a single pass over the archive, so
    delivering a chunk only moves its files.
    """

    def __init__(
        self, archive_df: DataFrame, landing_dir: str, order: str = "msg_offset"
    ):
        self._archived = archive_df
        self._folder = landing_dir
        self._order = order
        self._spark = archive_df.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism

    @property
    def topic(self) -> FolderTopic:
        """The landing directory as a topic, if the rows are messages. Batch size is capped regardless of chunk size."""
        return FolderTopic(
            self._folder, {"maxBytesPerTrigger": str(_MAX_BYTES_PER_CORE * self._cores)}
        )

    def stream(self) -> DataFrame:
        """Stream the rows as they are delivered."""
        return read_parquet_stream(self._spark, self._folder, self._archived.schema)

    def cut_points(self, num_chunks: int) -> list[int | datetime]:
        """Return the order column's quantiles that split the rows into ``num_chunks`` (at least 2) of similar size."""
        is_timestamp = self._archived.schema[self._order].dataType == TIMESTAMP
        order_col = unix_micros(self._order) if is_timestamp else col(self._order)
        percentiles = [i / num_chunks for i in range(1, num_chunks)]
        boundaries = self._archived.agg(
            percentile_approx(order_col, percentiles, 50 * num_chunks)
        ).first()[0] or [0] * len(percentiles)
        return list(map(times.from_micros, boundaries)) if is_timestamp else boundaries

    def split_at(self, *boundaries: int | datetime) -> Iterator[int]:
        """Deliver all rows, starting a new chunk at each boundary, and yield each chunk's index after delivery."""
        staging_dir = self._stage(boundaries)
        arrival_ms = 0
        files.make_dirs(self._spark, self._folder)
        for chunk_index in range(len(boundaries) + 1):
            for name in files.glob_paths(
                self._spark, staging_dir, f"part={chunk_index}/part-*"
            ):
                arrival_ms = max(time.time_ns() // 1_000_000, arrival_ms + 1)
                files.move_staged_file(
                    self._spark, f"{staging_dir}/{name}", self._folder, arrival_ms
                )
            yield chunk_index

    def in_parts(self, min_chunks: int = 2) -> Iterator[int]:
        """Like ``split_at``, but with at least ``min_chunks`` chunks of similar size."""
        num_chunks = max(
            min_chunks, math.ceil(self._rows / (_MAX_ROWS_PER_CORE * self._cores))
        )
        yield from self.split_at(*self.cut_points(num_chunks))

    def as_backlog(self, num_batches: int) -> FolderTopic:
        """Deliver all rows at once and return a topic that streams them in roughly ``num_batches`` or more batches."""
        num_chunks = len(list(self.in_parts(num_batches)))
        num_files = len(self.topic.read(self._spark).inputFiles())
        return FolderTopic(
            self._folder, {"maxFilesPerTrigger": str(math.ceil(num_files / num_chunks))}
        )

    def run(
        self, start_query: Callable[[DataFrame], StreamingQuery], min_chunks: int = 2
    ) -> None:
        """Replay all rows through an ``availableNow`` query, calling ``start_query`` to restart it for each chunk."""
        for _ in self.in_parts(min_chunks):
            await_queries(start_query(self.stream()))

    def _stage(self, boundaries: Sequence[int | datetime]) -> str:
        """Write each chunk to its own staging directory, with enough files for every core to read one."""
        bounds_col = array(
            *(
                (
                    times.timestamp_literal(bound)
                    if isinstance(bound, datetime)
                    else lit(bound)
                )
                for bound in boundaries
            )
        )
        chunk_index = size(
            F.filter(bounds_col, lambda bound: bound <= col(self._order))
        )
        num_chunks = len(boundaries) + 1
        staging_dir = f"{self._folder}-staging-{uuid.uuid4().hex}"
        tasks_per_chunk = min(
            max(self._rows // (num_chunks * _MIN_ROWS_PER_FILE), 1), self._cores
        )
        partition_id = col("part") * tasks_per_chunk + pmod(
            F.hash(self._archived.columns[0]), lit(tasks_per_chunk)
        )
        partitioned_df = self._archived.withColumn("part", chunk_index).repartitionById(
            num_chunks * tasks_per_chunk, partition_id
        )
        partitioned_df.write.option(
            "maxRecordsPerFile", _MAX_ROWS_PER_CORE
        ).partitionBy("part").parquet(staging_dir)
        return staging_dir

    @cached_property
    def _rows(self) -> int:
        return self._archived.count()


def replay_in_lockstep(spark: SparkSession, *replays: Iterator[int]) -> Iterator[int]:
    """Advance multiple replays in lockstep until all are exhausted, yielding the index of each step."""
    while (
        step := max(
            run_concurrently(spark, (partial(next, replay, -1) for replay in replays))
        )
    ) >= 0:
        yield step
