"""Ingest the quote and post topics into the store. Invalid messages are quarantined and never fail a stream."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions import times
from tickmood.ml.model import DirectionModel
from tickmood.operators.messages import (
    filter_valid_messages,
    decode_posts,
    decode_quotes,
    rejected,
)
from tickmood.operators.stamps import with_processed_at, mark_unscored
from tickmood.sources.store import Store
from tickmood.sources.tables import Table
from tickmood.sources.topics import Topic
from tickmood.streaming.batches import LIVE_TRIGGER, MicroBatch, Trigger, start_batches

_MIN_ROWS_PER_TASK = 10_000

# The counts and timestamps of ``IngestBatchMetrics``, in field order.
_BATCH_METRICS_EXPR = """array(
    count(*), count(reason), max(unix_micros(processedat)), max(unix_micros(appendedat)),
    min(unix_micros(arrivedat)), bigint(avg(unix_micros(arrivedat))), max(unix_micros(arrivedat))
) AS figures"""


@dataclass(frozen=True)
class IngestBatchMetrics:
    """Metrics passed to ingestion listeners after a batch is written."""

    batch: MicroBatch
    model_version: int | None
    messages: int
    rejected: int
    processed_at: datetime
    last_appended: datetime
    first_arrival: datetime
    mean_arrival: datetime
    last_arrival: datetime


Listeners = Sequence[Callable[[IngestBatchMetrics], None]]


def ingest_quotes(
    source: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    listeners: Listeners = (),
) -> StreamingQuery:
    """Store every valid quote from ``source`` with its batch's processing timestamp."""

    def process_batch(batch: MicroBatch) -> None:
        _write_batch(
            batch,
            filter_valid_messages(batch.rows),
            store.quotes,
            store.rejected_quotes,
            listeners,
        )

    decoded_df = decode_quotes(source.stream(store.spark)).drop("update_id")
    return start_batches(
        with_processed_at(decoded_df), process_batch, checkpoint, trigger
    )


def ingest_posts(
    source: Topic,
    store: Store,
    checkpoint: str,
    model_provider: Callable[[], DirectionModel | None],
    trigger: Trigger = LIVE_TRIGGER,
    listeners: Listeners = (),
) -> StreamingQuery:
    """Store every valid post from ``source`` with its predicted direction.

    While ``model_provider`` returns no model, posts are stored unscored so that training data accumulates.
    """

    def process_batch(batch: MicroBatch) -> None:
        model = model_provider()
        posts_df = filter_valid_messages(batch.rows)
        posts_df, model_version = (
            (model.score(posts_df), model.version)
            if model
            else (mark_unscored(posts_df), None)
        )
        _write_batch(
            batch, posts_df, store.posts, store.rejected_posts, listeners, model_version
        )

    decoded_df = decode_posts(source.stream(store.spark)).drop("post_id")
    return start_batches(
        with_processed_at(decoded_df), process_batch, checkpoint, trigger
    )


def _write_batch(
    batch: MicroBatch,
    valid_df: DataFrame,
    table: Table,
    quarantine: Table,
    listeners: Listeners,
    model_version: int | None = None,
) -> None:
    message_count, rejected_count, *timestamps = _cache_and_collect_metrics(batch)
    if not message_count:
        return
    outputs = [
        (table, valid_df, message_count - rejected_count),
        (quarantine, rejected(batch.rows), rejected_count),
    ]
    # Coalesce a small batch into one task so it writes one file per day instead of one per topic partition.
    num_tasks = math.ceil(message_count / _MIN_ROWS_PER_TASK)
    batch.append_each(
        {target: df.coalesce(num_tasks) for target, df, count in outputs if count}
    )
    metrics = IngestBatchMetrics(
        batch,
        model_version,
        message_count,
        rejected_count,
        *map(times.from_micros, timestamps),
    )
    for listener in listeners:
        listener(metrics)


def _cache_and_collect_metrics(batch: MicroBatch) -> list[int | None]:
    """Materialize the cached batch so it is decoded once for both writes, and collect its metrics without a shuffle."""
    observation = Observation()
    batch.rows.observe(observation, expr(_BATCH_METRICS_EXPR)).write.save(
        format="noop", mode="append"
    )
    return observation.get["figures"]
