"""Deduplicate and store quotes and posts, which retries and redundant feed clients can deliver more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickmood.operators.messages import (
    POST_IDENTITY,
    QUOTE_IDENTITY,
    filter_valid_messages,
    decode_posts,
    decode_quotes,
)
from tickmood.operators.stamps import with_processed_at, mark_unscored
from tickmood.schemas import LONG, POSTS, QUOTES
from tickmood.session import ROCKSDB_STATE_SETTINGS, settings_changed
from tickmood.sources.tables import Table
from tickmood.streaming.batches import LIVE_TRIGGER, Trigger, start_batches

UNIQUE_QUOTES = QUOTES.extended("unique_quotes", update_id=LONG)
UNIQUE_POSTS = POSTS.extended("unique_posts", post_id=LONG)


def store_unique_quotes(
    messages: DataFrame, table: Table, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Append the first quote for each symbol and order-book update id. Quotes without an update id are all kept."""
    quotes = filter_valid_messages(decode_quotes(messages))
    return _deduplicate_and_store(
        with_processed_at(quotes), QUOTE_IDENTITY, table, checkpoint, trigger
    )


def store_unique_posts(
    messages: DataFrame, table: Table, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Append the first post for each post id, unscored. Posts without a post id are all kept."""
    posts = filter_valid_messages(decode_posts(messages))
    return _deduplicate_and_store(
        mark_unscored(posts), POST_IDENTITY, table, checkpoint, trigger
    )


def _deduplicate_and_store(
    df: DataFrame,
    dedup_keys: Sequence[str],
    table: Table,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Deduplicate on ``dedup_keys``, storing the row with the lowest ``id`` from the first batch containing each key.

    Uses an aggregation because ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all
    duplicates of a key to one task. Duplicates can arrive arbitrarily late, so the state never expires. It is stored
    in RocksDB regardless of the session default, so each batch looks up only its own keys instead of reading all state.
    """
    columns = table.spec.schema.names
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in dedup_keys))
    # Order by batch time first, because ids in a multi-partition topic are not guaranteed to increase across batches.
    sort_struct = struct(
        "batch_time", "id", *(name for name in columns if name != "id")
    )
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    deduplicated_df = timestamped_df.groupBy(
        *dedup_keys, when(has_null_key, col("id"))
    ).agg(F.min(sort_struct).alias("first"))
    new_records_df = deduplicated_df.select("first.*").filter(
        col("batch_time") == current_timestamp()
    )
    with settings_changed(df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return start_batches(
            new_records_df,
            lambda batch: batch.append(table, batch.rows),
            checkpoint,
            trigger,
            mode="update",
        )
