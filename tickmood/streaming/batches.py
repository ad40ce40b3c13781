"""Helpers for ``foreachBatch`` processing with exactly-once output across restarts."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickmood.session import cached, create_empty_df, run_concurrently
from tickmood.sources import files
from tickmood.sources.tables import Table

Trigger = Mapping[str, object]

# Process all data available at startup, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def processing_time_trigger(interval: timedelta) -> Trigger:
    """Return a trigger that starts a batch at a fixed interval."""
    return {"processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"}


# Start each batch as soon as the previous one finishes.
LIVE_TRIGGER = processing_time_trigger(timedelta(0))


class TableBaselines:
    """Each table's maximum id before a query first wrote to it, persisted in the query's checkpoint.

    Pre-existing rows may come from a run whose checkpoint was lost, in which case their messages will be reprocessed.
    """

    def __init__(self, checkpoint: str):
        self._folder = f"{checkpoint}/inherited"
        self._known: dict[str, int | None] = {}

    def highest_id(self, table: Table) -> int | None:
        """Return the table's ``highest_id`` before the query's first write, or None if it was empty."""
        table_name = table.spec.name
        if table_name not in self._known:
            # Store the value as a directory name, because a directory cannot be partially written.
            baseline_dir = f"{self._folder}/{table_name}"
            if not files.list_suffixes(table.spark, baseline_dir, ""):
                files.make_dirs(
                    table.spark, f"{baseline_dir}/{json.dumps(table.highest_id())}"
                )
            self._known[table_name] = json.loads(
                files.list_suffixes(table.spark, baseline_dir, "")[0]
            )
        return self._known[table_name]


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with cached ``rows``. If ``may_repeat`` is set, some of its output may already be written."""

    rows: DataFrame
    number: int
    may_repeat: bool
    inheritance: TableBaselines

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` exactly once. It must be derived only from this batch."""
        baseline_max_id = self.inheritance.highest_id(table)
        if self.may_repeat:
            table.append_missing(df)
        elif baseline_max_id is not None:
            table.append_missing(df, baseline_max_id)
        else:
            table.append(df)

    def append_each(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.rows.sparkSession,
            (partial(self.append, *output) for output in outputs.items()),
        )


def start_batches(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch of ``stream_df``.

    Spark logs a batch's offsets before running it, so only batches logged before this start can be retries. Other
    batches only incur a key lookup if their ids overlap the table's pre-existing rows (see ``TableBaselines``).
    """
    last_logged_batch_id = max(
        files.numbers(stream_df.sparkSession, f"{checkpoint}/offsets"), default=-1
    )
    baselines = TableBaselines(checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(
                MicroBatch(
                    batch_df, batch_id, batch_id <= last_logged_batch_id, baselines
                )
            )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class BatchStateStore:
    """State passed from each batch to the next, stored as Parquet alongside the query's checkpoint.

    Unlike keyed state, it remains a DataFrame, so a hot key is not confined to one task. Each batch writes a new
    snapshot directory, so a retried batch reads the same state as its first attempt.
    """

    _COMPLETE = "_complete"
    _NOTE = "_note"

    def __init__(self, spark: SparkSession, state_dir: str, schema: StructType):
        self._spark = spark
        self._folder = state_dir
        self._schema = schema
        self._written: deque[tuple[int, str]] = deque()

    def received(self, batch: MicroBatch) -> DataFrame:
        """Read the state saved by the batch preceding ``batch``."""
        return self._read(self._left_for(batch))

    def note(self, batch: MicroBatch | None = None) -> dict:
        """Read the metadata saved by the batch preceding ``batch``, or by the latest batch if omitted."""
        path = self._left_for(batch)
        return (
            json.loads(files.read_text(self._spark, f"{path}/{self._NOTE}"))
            if path
            else {}
        )

    def leave(
        self, batch: MicroBatch, state_df: DataFrame, metadata: dict | None = None
    ) -> DataFrame:
        """Save ``state_df`` and a small ``metadata`` dict for the next batch, and return the state as stored."""
        path = f"{self._folder}/batch-{batch.number}-{uuid.uuid4().hex}"
        state_df.select(self._schema.names).to(self._schema).write.parquet(path)
        files.write_text(
            self._spark, f"{path}/{self._NOTE}", json.dumps(metadata or {})
        )
        files.write_text(self._spark, f"{path}/{self._COMPLETE}", "")
        self._written.append((batch.number, path))
        while self._written[0][0] < batch.number - 1:
            files.remove_owned_dir(self._spark, self._written.popleft()[1])
        return self._read(path)

    def remaining(self) -> DataFrame:
        """Read the state saved by the last batch, for use after the query has terminated."""
        return self._read(self._left_for(None))

    def _left_for(self, batch: MicroBatch | None) -> str | None:
        snapshots = self._stored()
        batch_id = max(snapshots, default=-1) if batch is None else batch.number - 1
        return snapshots[batch_id] if batch_id >= 0 else None

    def _stored(self) -> dict[int, str]:
        """Return the fully written snapshot directories, keyed by batch id."""
        paths = {
            name: f"{self._folder}/batch-{name}"
            for name in files.list_suffixes(self._spark, self._folder, "batch-")
        }
        return {
            int(name.split("-")[0]): path
            for name, path in paths.items()
            if files.exists(self._spark, f"{path}/{self._COMPLETE}")
        }

    def _read(self, path: str | None) -> DataFrame:
        return (
            self._spark.read.schema(self._schema).parquet(path)
            if path
            else create_empty_df(self._spark, self._schema)
        )
