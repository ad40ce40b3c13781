"""Metrics log with one row per stored batch, for monitoring ingestion lag.

A row's ``processedat`` is set when its batch is planned, so the delay shown on dashboards excludes the batch's own
scoring and write time. The delays logged here are measured from message arrival to write completion.
"""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tickmood.functions import times
from tickmood.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, TableSpec, columns
from tickmood.session import create_local_df
from tickmood.sources.store import Store
from tickmood.sources.tables import Table
from tickmood.sources.topics import Topic
from tickmood.streaming.ingest import IngestBatchMetrics

_BATCH_LOG_SCHEMA = columns(
    feed=STRING,
    batch_id=LONG,
    processedat=TIMESTAMP,
    storedat=TIMESTAMP,
    messages=LONG,
    rejected=LONG,
    rows_per_second=DOUBLE,
    backlog=LONG,
    mean_delay=DOUBLE,
    max_delay=DOUBLE,
    model_version=INT,
)


def get_batch_log_table(store: Store, feed: str) -> Table:
    """Return a feed's batch log table. Each ingestion job has its own, so every table has a single writer."""
    key_cols = ("processedat", "batch_id")
    return store.table(
        TableSpec(
            f"{feed}_batches",
            _BATCH_LOG_SCHEMA,
            key_cols,
            time="processedat",
            optional=("model_version",),
        )
    )


class BatchMetricsListener:
    """An ingestion listener that logs each batch's size, throughput, delay and backlog."""

    def __init__(self, store: Store, feed: str, topic: Topic):
        self._log = get_batch_log_table(store, feed).create()
        self._feed = feed
        self._topic = topic
        self._waiting = 0
        self._counted_until: datetime | None = None

    def __call__(self, metrics: IngestBatchMetrics) -> None:
        spark = self._log.spark
        stored_at = times.utc_now()
        duration = max(stored_at - metrics.processed_at, times.MICROSECOND)
        entry = {
            "feed": self._feed,
            "batch_id": metrics.batch.number,
            "processedat": metrics.processed_at,
            "storedat": stored_at,
            "messages": metrics.messages,
            "rejected": metrics.rejected,
            "rows_per_second": metrics.messages / duration.total_seconds(),
            "backlog": self._backlog(metrics),
            "mean_delay": (
                stored_at - max(metrics.mean_arrival, metrics.first_arrival)
            ).total_seconds(),
            "max_delay": (stored_at - metrics.first_arrival).total_seconds(),
            "model_version": metrics.model_version,
        }
        row = [entry[name] for name in _BATCH_LOG_SCHEMA.names]
        metrics.batch.append(
            self._log, create_local_df(spark, [row], _BATCH_LOG_SCHEMA)
        )

    def _backlog(self, metrics: IngestBatchMetrics) -> int:
        """Update and return the number of messages pending after a batch. Each is counted once, when first seen."""
        if self._counted_until is None or self._counted_until <= metrics.last_arrival:
            self._waiting, self._counted_until = 0, metrics.last_arrival
        else:
            self._waiting = max(self._waiting - metrics.messages, 0)
        new_messages_df = self._topic.read(self._log.spark, after=self._counted_until)
        count, last_arrival = new_messages_df.agg(
            F.count("*"), unix_micros(F.max("arrivedat"))
        ).first()
        self._waiting, self._counted_until = (
            self._waiting + count,
            times.from_micros(last_arrival) or self._counted_until,
        )
        return self._waiting
