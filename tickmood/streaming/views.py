"""Streaming materialized views that are updated no matter how late the input arrives.

Each view is a streaming aggregation in update mode. Spark partially aggregates before the shuffle and versions the
state, so hot keys are cheap and batch replays are idempotent. The state has one entry per output row, so it grows
with the time range and the number of symbols, not with the number of messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions import times
from tickmood.operators.messages import (
    QUOTE_NUMBERS,
    filter_valid_messages,
    decode_quotes,
)
from tickmood.operators.monitoring import get_post_timings, get_quote_timings
from tickmood.operators.trend import compute_bucket_means
from tickmood.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TableSpec, columns
from tickmood.sources.tables import ParquetTable
from tickmood.streaming.batches import LIVE_TRIGGER, Trigger, start_batches

MINUTE_MEANS = TableSpec(
    "minute_means",
    columns(symbol=STRING, timestamp=TIMESTAMP, quotes=LONG, avgaskprice=DOUBLE),
    key=("symbol", "timestamp"),
    hourly=True,
)
MESSAGE_RATES = TableSpec(
    "message_rates",
    columns(time=TIMESTAMP, no_prices=LONG, no_tweets=LONG),
    key=("time",),
    time="time",
)
LATEST_QUOTES = TableSpec(
    "latest_quotes",
    columns(
        symbol=STRING,
        msg_offset=LONG,
        timestamp=TIMESTAMP,
        **dict.fromkeys(QUOTE_NUMBERS, DOUBLE)
    ),
    key=("symbol",),
    time=None,
)


def maintain_view(
    view: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Upsert the rows of the streaming aggregation ``view`` into ``table`` whenever they change."""
    return start_batches(
        view, lambda batch: table.upsert(batch.rows), checkpoint, trigger, mode="update"
    )


def compute_minute_means(messages: DataFrame) -> DataFrame:
    """Compute the valid quote count and mean ask price per symbol and minute."""
    return compute_bucket_means(
        filter_valid_messages(decode_quotes(messages)), by=["symbol"]
    )


def compute_message_rates(quotes: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the stored quotes and posts by the minute they were received."""
    timings = (
        get_quote_timings(quotes)
        .unionByName(get_post_timings(posts))
        .filter(col("time").isNotNull())
    )
    return timings.groupBy(times.bucket_start("time").alias("time")).agg(
        count_if(col("feed") == "quotes").alias("no_prices"),
        count_if(col("feed") == "posts").alias("no_tweets"),
    )


def get_latest_quotes(messages: DataFrame) -> DataFrame:
    """Return the latest valid quote for each symbol, breaking timestamp ties by the highest message offset."""
    latest_quote = F.max(struct("timestamp", "msg_offset", *QUOTE_NUMBERS))
    return (
        filter_valid_messages(decode_quotes(messages))
        .groupBy("symbol")
        .agg(latest_quote.alias("quote"))
        .select("symbol", "quote.*")
    )
