"""Live service that runs quote ingestion, post scoring, trend refresh and optional retraining in one Spark session."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tickmood.functions import times
from tickmood.jobs.trend_upkeep import refresh_trend
from tickmood.ml.registry import ModelSource
from tickmood.ml.training import UntrainableError, train_and_save
from tickmood.operators.messages import DEFAULT_SYMBOL
from tickmood.operators.trend import get_high_water_mark
from tickmood.sources.store import Store
from tickmood.sources.topics import Topic
from tickmood.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    processing_time_trigger,
    await_queries,
    start_batches,
)
from tickmood.streaming.health import BatchMetricsListener
from tickmood.streaming.ingest import IngestBatchMetrics, ingest_posts, ingest_quotes

logger = logging.getLogger(__name__)


@dataclass
class LiveService:
    """Ingests quotes and posts into ``store`` and keeps the trend for ``symbol`` up to date.

    The model at ``model_location`` is loaded on each start; without one, posts are stored unscored. With
    ``follow_models``, the running post stream reloads the model whenever a newer one is available.
    ``retrain_interval`` enables periodic retraining. ``record_batches`` records per-batch metrics (see ``health``).
    """

    quote_topic: Topic
    post_topic: Topic
    store: Store
    checkpoint: str
    model_location: str | None = None
    symbol: str = DEFAULT_SYMBOL
    refresh_interval: timedelta | None = timedelta(seconds=60)
    retrain_interval: timedelta | None = None
    follow_models: bool = False
    record_batches: bool = False
    _ingests: list[StreamingQuery] = field(default_factory=list, init=False)
    _timers: list[StreamingQuery] = field(default_factory=list, init=False)
    _quotes_stored_until: datetime | None = field(default=None, init=False)
    _trend_until: datetime | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        if self.retrain_interval and not self.model_location:
            raise ValueError("retraining needs a model location")

    def start(self, trigger: Trigger = LIVE_TRIGGER) -> "LiveService":
        """Start the ingest queries and periodic tasks without blocking. Exiting a ``with`` block stops them."""
        try:
            self._start_ingests(trigger)
            if self.refresh_interval:
                self._repeat(
                    "refresh",
                    self.refresh_interval,
                    partial(self._refresh_behind, self._ingests[0]),
                )
            if self.retrain_interval:
                self._repeat("retrain", self.retrain_interval, self.retrain)
        except BaseException:
            self.stop()
            raise
        return self

    def wait(self) -> None:
        """Block until any query terminates, then stop the others. If a query failed, raise its exception."""
        with self:
            while (queries := [*self._ingests, *self._timers]) and not any(
                q.awaitTermination(1) for q in queries
            ):
                pass

    def stop(self) -> None:
        """Stop all ingest queries and periodic tasks."""
        queries, self._ingests, self._timers = [*self._ingests, *self._timers], [], []
        for query in queries:
            query.stop()
        self._trend_until = None

    def __enter__(self) -> "LiveService":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def drain(self) -> None:
        """Ingest the currently available messages from both topics concurrently, then stop."""
        with self:
            self._start_ingests(AVAILABLE_NOW_TRIGGER)
            await_queries(*self._ingests)

    def catch_up(self) -> None:
        """Block until the running ingest queries have stored all available messages."""
        # Wait twice: the first wait can be satisfied by a poll that started before the latest messages arrived.
        for query in 2 * self._ingests:
            query.processAllAvailable()

    def refresh(self, now: datetime | None) -> None:
        """Extend the trend with the minutes that have closed by ``now``, or with all minutes if ``now`` is None."""
        appended_df = refresh_trend(
            self.store.trend,
            self.store.quotes.read,
            now,
            self.symbol,
            self._trend_until,
        )
        # The latest appended row has the highest id, unless the ids have overflowed to negative values.
        self._trend_until = (
            get_high_water_mark(appended_df.filter("id > 0")) or self._trend_until
        )

    def retrain(self) -> bool:
        """Train and save a model on the stored posts and trend. Return False if the training data is insufficient."""
        try:
            result = train_and_save(
                self.store.posts.read(), self.store.trend.read(), self.model_location
            )
        except UntrainableError as exc:
            logger.info("not training yet: %s", exc)
            return False
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "trained a model with AUC %s",
                dict(result.metrics.select("split_name", "auc").collect()),
            )
        return True

    def _start_ingests(self, trigger: Trigger) -> None:
        store = self.store.create()
        listeners = [self._note_progress, *self._recorders("quotes", self.quote_topic)]
        self._ingests.append(
            ingest_quotes(
                self.quote_topic, store, f"{self.checkpoint}/quotes", trigger, listeners
            )
        )

        model_source = ModelSource(
            store.spark,
            self.model_location,
            follow=self.follow_models or bool(self.retrain_interval),
        )
        checkpoint = f"{self.checkpoint}/posts"
        listeners = self._recorders("posts", self.post_topic)
        self._ingests.append(
            ingest_posts(
                self.post_topic, store, checkpoint, model_source, trigger, listeners
            )
        )

    def _recorders(self, feed: str, topic: Topic) -> list[BatchMetricsListener]:
        return (
            [BatchMetricsListener(self.store, feed, topic)]
            if self.record_batches
            else []
        )

    def _note_progress(self, metrics: IngestBatchMetrics) -> None:
        self._quotes_stored_until = metrics.last_appended

    def _refresh_behind(self, quote_query: StreamingQuery) -> None:
        """Refresh the trend up to the wall-clock time, capped at the ingest progress while there is a quote backlog."""
        if (
            quote_query.lastProgress is not None
            and not quote_query.status["isDataAvailable"]
        ):
            self.refresh(times.utc_now())
        elif self._quotes_stored_until is not None:
            self.refresh(min(times.utc_now(), self._quotes_stored_until))

    def _repeat(
        self, name: str, interval: timedelta, task: Callable[[], object]
    ) -> None:
        """Run ``task`` from a rate-source query, so it is triggered, monitored and stopped like the ingest queries."""
        rate_stream = (
            self.store.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        self._timers.append(
            start_batches(
                rate_stream,
                lambda _: task(),
                f"{self.checkpoint}/{name}",
                processing_time_trigger(interval),
            )
        )
