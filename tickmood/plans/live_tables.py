"""Tables maintained by streaming jobs, returned in their final state after a full replay of the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmood.ml.registry import read_model
from tickmood.operators.messages import DEFAULT_SYMBOL
from tickmood.plans.workspace import Workspace
from tickmood.schemas import POSTS, QUOTES, SYMBOL_TREND
from tickmood.streaming import tallies, unique, views
from tickmood.streaming.batches import AVAILABLE_NOW_TRIGGER, await_queries
from tickmood.streaming.delay import MOVING_DELAYS, emit_moving_delays
from tickmood.streaming.replay import replay_in_lockstep
from tickmood.streaming.trend import (
    LABELLED_POSTS,
    UNCOUNTED_QUOTES,
    LabelStream,
    TrendStream,
)


def stream_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each symbol's next-minute trend from the quote topic, allowing quotes up to one minute late."""
    workspace = Workspace(spark, archive_dir)
    trend_stream = TrendStream(
        workspace.table(SYMBOL_TREND),
        workspace.table(UNCOUNTED_QUOTES),
        workspace.checkpoint,
    )
    workspace.quote_replay(order="appendedat").run(
        lambda messages: trend_stream.start(messages, AVAILABLE_NOW_TRIGGER)
    )
    trend_stream.close()
    return trend_stream.table.read()


def stream_label_posts(
    spark: SparkSession, archive_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Label the post stream with the trend derived from the quote topic."""
    workspace = Workspace(spark, archive_dir)
    labelled_table = workspace.table(LABELLED_POSTS)
    label_stream = LabelStream(
        labelled_table,
        workspace.table(SYMBOL_TREND),
        workspace.table(UNCOUNTED_QUOTES),
        workspace.checkpoint,
        symbol,
    )
    quotes = workspace.quote_replay(order="appendedat")
    posts = workspace.post_replay(order="appendedat")
    for _ in replay_in_lockstep(spark, quotes.in_parts(), posts.in_parts()):
        await_queries(
            label_stream.start(quotes.stream(), posts.stream(), AVAILABLE_NOW_TRIGGER)
        )
    label_stream.close()
    return labelled_table.read().withColumnRenamed("id", "msg_offset")


def stream_minute_means(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain the mean ask price per symbol and minute from the quote topic, updating it as late quotes arrive."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(views.MINUTE_MEANS)
    workspace.quote_replay().run(
        lambda messages: views.maintain_view(
            views.compute_minute_means(messages),
            table,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return table.read()


def stream_latest_quotes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain the latest best bid and ask per symbol. An out-of-order quote never overwrites a newer one."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(views.LATEST_QUOTES)
    workspace.quote_replay().run(
        lambda messages: views.maintain_view(
            views.get_latest_quotes(messages),
            table,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return table.read()


def stream_message_rates(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain the dashboard's per-minute quote and post counts as rows are stored."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(views.MESSAGE_RATES)
    quotes = workspace.replay(QUOTES.name, workspace.archive.quotes(), order="id")
    posts = workspace.replay(POSTS.name, workspace.archive.posts(), order="id")
    for _ in replay_in_lockstep(spark, quotes.in_parts(), posts.in_parts()):
        await_queries(
            views.maintain_view(
                views.compute_message_rates(quotes.stream(), posts.stream()),
                table,
                workspace.checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    return table.read()


def stream_moving_delay(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Emit the 91-quote moving average of each symbol's processing delay as quotes are stored."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(MOVING_DELAYS)
    replay = workspace.replay(QUOTES.name, workspace.archive.quotes(), order="id")
    replay.run(
        lambda quotes: emit_moving_delays(
            quotes, table, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read()


def stream_unique_quotes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate and store order-book updates, regardless of how often or how late they are redelivered."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(unique.UNIQUE_QUOTES)
    workspace.quote_replay().run(
        lambda messages: unique.store_unique_quotes(
            messages, table, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read().select(
        col("id").alias("msg_offset"), "symbol", "update_id", "timestamp", "askprice"
    )


def stream_unique_posts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate posts by post ID and store them, regardless of how often or how late they are redelivered."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(unique.UNIQUE_POSTS)
    workspace.post_replay().run(
        lambda messages: unique.store_unique_posts(
            messages, table, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read().select(
        col("id").alias("msg_offset"), "post_id", "timestamp", "receivedat", "text"
    )


def stream_sliding_signal(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain the share of posts predicting a price rise in each five-minute sliding window of the post topic."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(tallies.SLIDING_SIGNAL)
    model = read_model(workspace.archive)
    workspace.post_replay().run(
        lambda messages: tallies.maintain_sliding_signal(
            messages, model, table, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read().select("window_start", "posts", "up_share")


def stream_frequent_words(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find tokens that make up about 1% or more of an hour's text, to detect spam and topics flooding the feed."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(tallies.TOKEN_SUMMARIES)
    workspace.post_replay().run(
        lambda messages: tallies.maintain_token_summaries(
            messages, table, workspace.checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return tallies.get_frequent_tokens(table.read())
