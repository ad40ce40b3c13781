"""Recovery jobs that replay missed messages and backfill missing predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, rtrim

from tickmood.jobs.identifiers import assign_unused_ids
from tickmood.ml.model import DirectionModel
from tickmood.operators.messages import (
    QUOTE_NUMBERS,
    filter_valid_messages,
    decode_posts,
    decode_quotes,
    rejected,
)
from tickmood.operators.stamps import with_processed_at, mark_unscored
from tickmood.session import cached, materialize
from tickmood.sources.store import Store
from tickmood.sources.tables import ParquetTable, Table


def replay_quotes(messages_df: DataFrame, store: Store) -> DataFrame:
    """Deduplicate the quotes in ``messages_df``, insert those missing from the store, and return the inserted rows.

    The deduplication key is the timestamp, the four numeric fields and the right-trimmed symbol.
    """
    trim_exprs = {"symbol": rtrim("symbol")}
    with cached(decode_quotes(messages_df)) as decoded_df:
        store.rejected_quotes.append_missing(rejected(decoded_df))
        quotes_df = filter_valid_messages(decoded_df).withColumns(trim_exprs)
        existing_df = store.quotes.read_days(
            store.quotes.days_of(quotes_df)
        ).withColumns(trim_exprs)
        missing_df = _deduplicate_new_records(
            quotes_df, existing_df, identity=["timestamp", *QUOTE_NUMBERS, "symbol"]
        )
    return _insert(store.quotes, with_processed_at(missing_df))


def replay_posts(messages_df: DataFrame, store: Store) -> DataFrame:
    """Deduplicate the posts in ``messages_df``, insert those missing from the store, and return the inserted rows.

    The deduplication key is the publication time and text. Posts are inserted unscored.
    """
    with cached(decode_posts(messages_df)) as decoded_df:
        store.rejected_posts.append_missing(rejected(decoded_df))
        posts_df = filter_valid_messages(decoded_df)
        existing_df = store.posts.read_days(store.posts.days_of(posts_df))
        missing_df = _deduplicate_new_records(
            posts_df,
            existing_df,
            identity=["timestamp", "text"],
            carried=["receivedat"],
        )
    return _insert(store.posts, mark_unscored(missing_df))


def _deduplicate_new_records(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    identity: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the lowest-offset record for each ``identity`` key that is not in ``existing_df``.

    A single aggregation over the union replaces a deduplication and an anti-join. It needs only one shuffle, and
    partial aggregation collapses duplicates in both inputs before that shuffle.
    """
    combined_df = incoming_df.select(*identity, "msg_offset", *carried).unionByName(
        existing_df.select(*identity), allowMissingColumns=True
    )
    deduplicated_df = combined_df.groupBy(*identity).agg(
        bool_or(col("msg_offset").isNull()).alias("is_stored"),
        F.min("msg_offset").alias("msg_offset"),
        *(min_by(name, "msg_offset").alias(name) for name in carried),
    )
    return materialize(deduplicated_df.filter(~col("is_stored")).drop("is_stored"))


def _insert(table: Table, df: DataFrame) -> DataFrame:
    with_ids_df = assign_unused_ids(
        df, col("msg_offset"), table.read(), below_zero=True
    )
    table.append(with_ids_df)
    return with_ids_df


def backfill_predictions(posts_table: ParquetTable, model: DirectionModel) -> DataFrame:
    """Score the stored posts that have no prediction, upsert them, and return the scored rows."""
    scored_df = materialize(
        model.score(posts_table.read().filter(col("prediction").isNull())).drop(
            "probability"
        )
    )
    posts_table.upsert(scored_df)
    return scored_df
