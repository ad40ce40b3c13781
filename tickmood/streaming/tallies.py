"""Incremental aggregates over the post stream, with running totals stored in the result table itself.

Scoring with a large vocabulary and pruning rare tokens both need per-batch joins, which cannot be followed by a
streaming aggregation. Instead, each row records the last batch applied to it, which makes batch replays idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tickmood.functions import times
from tickmood.functions.text import clean_tokens
from tickmood.functions.times import HOUR, MINUTE
from tickmood.ml.model import DirectionModel
from tickmood.operators.lookup import join_lookup
from tickmood.operators.messages import filter_valid_messages, decode_posts
from tickmood.operators.signals import count_sliding_window_votes
from tickmood.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TableSpec, columns
from tickmood.session import cached, materialize
from tickmood.sources.tables import ParquetTable
from tickmood.streaming.batches import LIVE_TRIGGER, MicroBatch, Trigger, start_batches

SLIDING_SIGNAL = TableSpec(
    "sliding_signal",
    columns(
        window_start=TIMESTAMP,
        posts=LONG,
        up_posts=LONG,
        up_share=DOUBLE,
        last_batch=LONG,
    ),
    key=("window_start",),
    time="window_start",
)
TOKEN_SUMMARIES = TableSpec(
    "token_summaries",
    columns(
        timestamp=TIMESTAMP,
        token_count=LONG,
        counters=ArrayType(columns(token=STRING, counted=LONG, missed=LONG)),
        last_batch=LONG,
    ),
    key=("timestamp",),
)


def _merge_stored_totals(
    batch: MicroBatch, table: ParquetTable, increments: DataFrame
) -> DataFrame:
    """Add the stored totals to a batch's ``increments``, skipping rows the batch has already been applied to.

    The stored row is exposed as the ``old`` struct. Totals written under another checkpoint raise an error, because
    there is no way to tell which messages they include.
    """
    if batch.number == 0 and batch.inheritance.highest_id(table) is not None:
        raise RuntimeError(
            f"{table.spec.name} holds the totals of another checkpoint; stream into a new table"
        )
    join_keys, increments = list(table.spec.key), materialize(increments)
    stored_df = table.read_days(table.days_of(increments)).select(
        *join_keys, struct("*").alias("old")
    )
    total_exprs = {
        name: col(name) + coalesce(f"old.{name}", lit(0))
        for name in increments.drop(*join_keys).columns
    }
    return (
        increments.join(stored_df, join_keys, "left")
        .filter(col("old").isNull() | (col("old.last_batch") < batch.number))
        .withColumns({**total_exprs, "last_batch": lit(batch.number)})
    )


def maintain_sliding_signal(
    messages: DataFrame,
    model: DirectionModel,
    table: ParquetTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    length: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain the share of posts predicting a price rise, over windows of ``length`` that slide every minute."""

    def upsert_batch(batch: MicroBatch) -> None:
        totals = _merge_stored_totals(
            batch, table, count_sliding_window_votes(model.score(batch.rows), length)
        )
        table.upsert(totals.withColumn("up_share", col("up_posts") / col("posts")))

    posts = filter_valid_messages(decode_posts(messages)).select(
        "id", "timestamp", "text"
    )
    return start_batches(posts, upsert_batch, checkpoint, trigger)


def maintain_token_summaries(
    messages: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    epsilon: float = 0.001,
) -> StreamingQuery:
    """Maintain approximate hourly token counts using lossy counting (Manku and Motwani, VLDB 2002).

    Each counter holds the occurrences since its token entered the summary (``counted``) and an upper bound on earlier
    occurrences (``missed``). It is pruned when their sum is at most ``epsilon`` times the hour's total token count.
    That threshold therefore bounds the undercount, and each hour keeps on the order of ``1 / epsilon`` counters
    regardless of vocabulary size.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        tokens = batch.rows.select(
            "timestamp", explode(clean_tokens("text")).alias("token")
        )
        with cached(
            tokens.groupBy("timestamp", "token").agg(count("*").alias("counted"))
        ) as counts:
            hourly_totals = _merge_stored_totals(
                batch,
                table,
                counts.groupBy("timestamp").agg(F.sum("counted").alias("token_count")),
            )
            table.upsert(
                hourly_totals.drop("old").join(
                    _merge_and_prune_counters(counts, hourly_totals, epsilon),
                    "timestamp",
                    "left",
                )
            )

    posts = filter_valid_messages(decode_posts(messages)).select(
        times.bucket_start("timestamp", HOUR).alias("timestamp"), "text"
    )
    return start_batches(posts, upsert_batch, checkpoint, trigger)


def _merge_and_prune_counters(
    counts: DataFrame, hourly_totals: DataFrame, epsilon: float
) -> DataFrame:
    """Merge a batch's exact ``counts`` into the stored hourly counters, pruning before collecting them into arrays."""
    thresholds = hourly_totals.select(
        "timestamp",
        floor(coalesce("old.token_count", lit(0)) * epsilon).alias("earlier_limit"),
        floor(col("token_count") * epsilon).alias("limit"),
    )
    merged_counters = (
        counts.unionByName(
            hourly_totals.select("timestamp", inline("old.counters")),
            allowMissingColumns=True,
        )
        .groupBy("timestamp", "token")
        .agg(F.sum("counted").alias("counted"), F.max("missed").alias("missed"))
    )
    return (
        join_lookup(merged_counters, thresholds, "timestamp")
        .withColumn("missed", coalesce("missed", "earlier_limit"))
        .filter(col("counted") + col("missed") > col("limit"))
        .groupBy("timestamp")
        .agg(collect_list(struct("token", "counted", "missed")).alias("counters"))
    )


def get_frequent_tokens(summaries: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return tokens whose share of the hourly token count may reach ``min_support``, with their estimated counts."""
    return (
        summaries.select("timestamp", "token_count", inline("counters"))
        .filter((col("counted") + col("missed")) / col("token_count") >= min_support)
        .select("timestamp", "token", "token_count", col("counted").alias("estimate"))
    )
