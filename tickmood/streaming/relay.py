"""Relay a raw feed to a topic, filtering for tracked symbols or keywords and adding a receive timestamp."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickmood.operators.messages import (
    DEFAULT_KEYWORDS,
    DEFAULT_SYMBOL,
    relay_posts,
    relay_quotes,
    route_posts,
)
from tickmood.session import run_concurrently
from tickmood.sources.topics import Topic
from tickmood.streaming.batches import LIVE_TRIGGER, MicroBatch, Trigger, start_batches


class Route(NamedTuple):
    """The words, phrases, tags or mentions that route a post to a ``target`` topic."""

    terms: Sequence[str]
    target: Topic


def publish_quotes(
    feed_df: DataFrame,
    target: Topic,
    checkpoint: str,
    symbol: str = DEFAULT_SYMBOL,
    trigger: Trigger = LIVE_TRIGGER,
    verbose: bool = False,
) -> list[StreamingQuery]:
    """Publish the feed's quotes for ``symbol``. With ``verbose``, a second query prints them."""
    return _publish(relay_quotes(feed_df, symbol), target, checkpoint, trigger, verbose)


def publish_posts(
    feed_df: DataFrame,
    target: Topic,
    checkpoint: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    trigger: Trigger = LIVE_TRIGGER,
    verbose: bool = False,
) -> list[StreamingQuery]:
    """Publish the feed's posts that mention any of ``keywords``. With ``verbose``, a second query prints them."""
    return _publish(
        relay_posts(feed_df, keywords), target, checkpoint, trigger, verbose
    )


def publish_routed(
    feed_df: DataFrame,
    routes: Mapping[str, Route],
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Publish each post to all matching ``routes``. The feed is read and parsed only once."""

    def process_batch(batch: MicroBatch) -> None:
        def publish_to_route(name: str) -> None:
            routes[name].target.publish(
                batch.rows.filter(col("topic") == name), batch.may_repeat
            )

        route_names = batch.rows.select("topic").distinct().collect()
        run_concurrently(
            batch.rows.sparkSession,
            (partial(publish_to_route, name) for (name,) in route_names),
        )

    routed_df = route_posts(
        feed_df, {name: route.terms for name, route in routes.items()}
    )
    return start_batches(routed_df, process_batch, checkpoint, trigger)


def print_messages(
    messages_df: DataFrame, checkpoint: str, trigger: Trigger = LIVE_TRIGGER
) -> StreamingQuery:
    """Print every message. Unlike the console sink, this collects one partition at a time and does not truncate."""

    def print_batch(batch_df: DataFrame, _: int) -> None:
        for (text,) in batch_df.toLocalIterator():
            print(text, flush=True)

    writer = messages_df.select(col("value").cast("string")).writeStream.foreachBatch(
        print_batch
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _publish(
    messages_df: DataFrame,
    target: Topic,
    checkpoint: str,
    trigger: Trigger,
    verbose: bool,
) -> list[StreamingQuery]:
    writer = target.stream_writer(messages_df).option(
        "checkpointLocation", f"{checkpoint}/publish"
    )
    queries = [writer.trigger(**trigger).start()]
    if verbose:
        queries.append(print_messages(messages_df, f"{checkpoint}/echo", trigger))
    return queries
