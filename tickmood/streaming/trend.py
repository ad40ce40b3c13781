"""Compute the trend and post labels directly from the streams, with append-only output.

Minutes close based on the topic's append time, ``appendedat``, so the streams must arrive in that order. An
event-time watermark would be unsafe: a single future-dated quote would close every earlier minute. Quotes that
cannot be counted are quarantined with a rejection reason.
"""

from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions import times
from tickmood.functions.times import MINUTE
from tickmood.operators.labels import label_posts
from tickmood.operators.messages import (
    DEFAULT_SYMBOL,
    POST_GRACE,
    QUOTE_GRACE,
    filter_valid_messages,
    decode_posts,
    decode_quotes,
    prefilter_by_symbol,
)
from tickmood.operators.trend import (
    sum_rollup_exprs,
    aggregate_ask_sums,
    trend_from_sums,
)
from tickmood.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TICK_SUM,
    TIMESTAMP,
    TableSpec,
    columns,
)
from tickmood.sources import files
from tickmood.sources.tables import Table
from tickmood.streaming.batches import (
    LIVE_TRIGGER,
    MicroBatch,
    BatchStateStore,
    Trigger,
    start_batches,
)
from tickmood.streaming.clock import (
    IDLE_TIMEOUT,
    TopicClock,
    collect_partition_progress,
)

LABELLED_POSTS = TableSpec(
    "labelled_posts",
    columns(id=LONG, timestamp=TIMESTAMP, text=STRING, label=INT),
    key=("timestamp", "id"),
)

UNCOUNTED_QUOTES = TableSpec(
    "uncounted_quotes",
    columns(
        id=LONG,
        appendedat=TIMESTAMP,
        symbol=STRING,
        timestamp=TIMESTAMP,
        askprice=DOUBLE,
        reason=STRING,
    ),
    key=("appendedat", "id"),
    time="appendedat",
)

_RECENT_SUMS_SCHEMA = columns(
    symbol=STRING,
    timestamp=TIMESTAMP,
    quotes=LONG,
    ask_ticks=TICK_SUM,
    ask_remainder=DOUBLE,
)
_PENDING_POSTS_SCHEMA = columns(id=LONG, timestamp=TIMESTAMP, text=STRING)


def _is_within_grace_period(grace_period: timedelta) -> Column:
    return times.micros_between("timestamp", "appendedat") <= times.micros(grace_period)


def _is_at_or_after(cutoff: datetime) -> Column:
    return col("timestamp") >= times.timestamp_literal(cutoff)


class TrendStream:
    """Appends each symbol's trend to ``table``, using quotes that reached the topic within ``grace_period``.

    Other quotes go to ``quarantine_table`` as 'beyond_grace' or, if delivered out of order, as 'minute_closed'.
    A minute stays open until the slowest topic partition catches up, ignoring partitions idle for ``idle_timeout``.
    The only state kept between batches is the topic clock and one row of sums per symbol and recent minute.
    """

    def __init__(
        self,
        table: Table,
        quarantine_table: Table,
        checkpoint: str,
        grace_period: timedelta = QUOTE_GRACE,
        idle_timeout: timedelta = IDLE_TIMEOUT,
    ):
        self.table = table
        self._uncounted = quarantine_table
        self._checkpoint = checkpoint
        self._closed_mark = f"{checkpoint}/closed"
        self._grace = grace_period
        self._idle_after = idle_timeout
        self._sums = BatchStateStore(
            table.spark, f"{checkpoint}/recent_minutes", _RECENT_SUMS_SCHEMA
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = LIVE_TRIGGER
    ) -> StreamingQuery:
        quotes = self.valid_quotes(messages)
        return start_batches(
            quotes,
            lambda batch: self.advance(batch, batch.rows),
            self._checkpoint,
            trigger,
        )

    @staticmethod
    def valid_quotes(messages: DataFrame) -> DataFrame:
        """Return valid quotes in the schema that ``advance`` expects. Unpartitioned topics default to partition 0."""
        partition = col("partition") if "partition" in messages.columns else lit(0)
        metadata_cols = partition.alias("partition"), current_timestamp().alias(
            "processedat"
        )
        return filter_valid_messages(decode_quotes(messages)).select(
            "id", "appendedat", "symbol", "timestamp", "askprice", *metadata_cols
        )

    def advance(self, batch: MicroBatch, quotes: DataFrame) -> datetime:
        """Process a batch's quotes, append the newly finalized trend rows and return the first pending minute."""
        if files.exists(self.table.spark, self._closed_mark):
            raise RuntimeError(
                "this stream was closed, and its last minutes cannot be revised"
            )
        prev_clock = TopicClock(**self._sums.note(batch))
        clock = prev_clock.advanced(
            collect_partition_progress(quotes), self._idle_after
        )
        prev_first_pending = self._first_unsettled(prev_clock)
        first_pending = self._first_unsettled(clock)

        in_open_minute = _is_at_or_after(prev_first_pending + MINUTE)
        reject_reason = when(
            ~_is_within_grace_period(self._grace), "beyond_grace"
        ).when(~in_open_minute, "minute_closed")
        batch_sums = aggregate_ask_sums(
            quotes.filter(reject_reason.isNull()), by=["symbol"]
        )
        partial_sums = (
            self._sums.received(batch)
            .filter(_is_at_or_after(prev_first_pending))
            .unionByName(batch_sums)
        )
        merged_sums = self._sums.leave(
            batch,
            partial_sums.groupBy("symbol", "timestamp").agg(*sum_rollup_exprs()),
            asdict(clock),
        )

        finalized_trend = trend_from_sums(merged_sums, by=["symbol"]).filter(
            ~_is_at_or_after(first_pending)
        )
        rejected_quotes = (
            quotes.withColumn("reason", reject_reason)
            .filter(isnotnull("reason"))
            .hint("rebalance")
        )
        batch.append_each(
            {self.table: finalized_trend, self._uncounted: rejected_quotes}
        )
        return first_pending

    def close(self) -> None:
        """Flush the pending minutes. Call only after the stream has stopped permanently."""
        files.make_dirs(self.table.spark, self._closed_mark)
        first_pending = self._first_unsettled(TopicClock(**self._sums.note()))
        self.table.append_missing(
            trend_from_sums(
                self._sums.remaining().filter(_is_at_or_after(first_pending)),
                by=["symbol"],
            )
        )

    def _first_unsettled(self, clock: TopicClock) -> datetime:
        """Return the last closed minute, whose trend row is pending because it depends on the oldest open minute."""
        return (
            times.start_of_minute(times.from_micros(clock.micros) - self._grace)
            - MINUTE
        )


class LabelStream:
    """Labels each post and appends it to ``labelled_table`` as soon as the trend row for its minute is final.

    The trend for ``symbol`` is computed from the quote stream and written to ``trend_table``. Posts are buffered
    until the quotes catch up, so either stream may run ahead of the other.
    """

    def __init__(
        self,
        labelled_table: Table,
        trend_table: Table,
        quarantine_table: Table,
        checkpoint: str,
        symbol: str = DEFAULT_SYMBOL,
        quote_grace_period: timedelta = QUOTE_GRACE,
        post_grace_period: timedelta = POST_GRACE,
    ):
        self._labelled = labelled_table
        self._checkpoint = checkpoint
        self._symbol = symbol
        self._post_grace = post_grace_period
        self._trend = TrendStream(
            trend_table, quarantine_table, checkpoint, quote_grace_period
        )
        self._waiting = BatchStateStore(
            labelled_table.spark, f"{checkpoint}/waiting_posts", _PENDING_POSTS_SCHEMA
        )

    def start(
        self,
        quote_messages: DataFrame,
        post_messages: DataFrame,
        trigger: Trigger = LIVE_TRIGGER,
    ) -> StreamingQuery:
        quotes = self._trend.valid_quotes(
            prefilter_by_symbol(quote_messages, self._symbol)
        ).filter(col("symbol") == self._symbol)
        posts = (
            filter_valid_messages(decode_posts(post_messages))
            .filter(_is_within_grace_period(self._post_grace))
            .select(_PENDING_POSTS_SCHEMA.names)
        )
        combined_stream = quotes.unionByName(posts, allowMissingColumns=True)
        return start_batches(combined_stream, self._advance, self._checkpoint, trigger)

    def close(self) -> None:
        """Flush the trend and label the buffered posts. Call only after both streams have stopped permanently."""
        self._trend.close()
        self._labelled.append_missing(self._label(self._waiting.remaining()))

    def _advance(self, batch: MicroBatch) -> None:
        is_quote = col("symbol").isNotNull()
        is_pending = _is_at_or_after(
            self._trend.advance(batch, batch.rows.filter(is_quote))
        )
        posts = self._waiting.received(batch).unionByName(
            batch.rows.filter(~is_quote).select(_PENDING_POSTS_SCHEMA.names)
        )
        self._waiting.leave(batch, posts.filter(is_pending))
        batch.append(self._labelled, self._label(posts.filter(~is_pending)))

    def _label(self, posts: DataFrame) -> DataFrame:
        trend_table = self._trend.table
        return label_posts(posts, trend_table.read_days(trend_table.days_of(posts)))
