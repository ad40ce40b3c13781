"""Jobs that relay, export, quarantine and archive raw messages."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickmood.functions.text import matched_terms
from tickmood.operators import messages
from tickmood.operators.audit import audit_feed
from tickmood.operators.messages import (
    DEFAULT_KEYWORDS,
    DEFAULT_SYMBOL,
    POST_GRACE,
    QUOTE_GRACE,
)
from tickmood.operators.stamps import with_processed_at, mark_unscored
from tickmood.plans.workspace import Workspace
from tickmood.schemas import TableSpec
from tickmood.session import cached, ensure_min_parallelism
from tickmood.sources.archive import POST_TOPIC, QUOTE_TOPIC, Archive
from tickmood.sources.tables import Table
from tickmood.sources.topics import FolderTopic, Topic
from tickmood.streaming import relay
from tickmood.streaming.batches import AVAILABLE_NOW_TRIGGER, await_queries

# Default post routing: maps each topic name to the terms it tracks.
DEFAULT_ROUTES = {
    "coin": ("bitcoin",),
    "tags": ("#btc", "$BTC", "@keplumu_1"),
    "phrases": ("bitcoin price", "bitcoin cash", "#bitcoin rising"),
}


def _resolve_target_topic(workspace: Workspace, target: Topic | None) -> Topic:
    return target or FolderTopic(f"{workspace.folder}/published")


def _with_text(published: DataFrame) -> DataFrame:
    return published.withColumn("published", col("value").cast("string"))


def publish_quote_feed(
    spark: SparkSession,
    archive_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    target: Topic | None = None,
    verbose: bool = False,
) -> DataFrame:
    """Replay the archived quote topic as an exchange feed, relay one symbol and return the published messages."""
    workspace = Workspace(spark, archive_dir)
    topic = _resolve_target_topic(workspace, target)
    feed = workspace.archive.message_stream(QUOTE_TOPIC)
    await_queries(
        *relay.publish_quotes(
            feed, topic, workspace.checkpoint, symbol, AVAILABLE_NOW_TRIGGER, verbose
        )
    )
    published = messages.decode_quotes(_with_text(topic.read(spark)))
    return published.select(
        "msg_offset", col("published").alias("value"), "timestamp", "update_id"
    )


def publish_post_feed(
    spark: SparkSession,
    archive_dir: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    target: Topic | None = None,
    verbose: bool = False,
) -> DataFrame:
    """Replay the archived post topic as a social feed, relay keyword matches and return the published messages."""
    workspace = Workspace(spark, archive_dir)
    topic = _resolve_target_topic(workspace, target)
    feed = workspace.archive.message_stream(POST_TOPIC)
    await_queries(
        *relay.publish_posts(
            feed, topic, workspace.checkpoint, keywords, AVAILABLE_NOW_TRIGGER, verbose
        )
    )
    published = messages.decode_posts(_with_text(topic.read(spark)))
    return published.select(
        "msg_offset", col("published").alias("value"), "text", "receivedat"
    )


def route_posts_by_terms(
    spark: SparkSession,
    archive_dir: str,
    terms_of: Mapping[str, Sequence[str]] = DEFAULT_ROUTES,
    targets: Mapping[str, Topic] | None = None,
) -> DataFrame:
    """Route the post feed to topics by their tracked terms and return each topic's posts with the matched terms."""
    workspace = Workspace(spark, archive_dir)
    targets = {
        name: FolderTopic(f"{workspace.folder}/published/{name}") for name in terms_of
    } | dict(targets or {})
    routes = {
        name: relay.Route(terms, targets[name]) for name, terms in terms_of.items()
    }
    await_queries(
        relay.publish_routed(
            workspace.archive.message_stream(POST_TOPIC),
            routes,
            workspace.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )

    def read_routed_posts(name: str) -> DataFrame:
        terms = matched_terms("text", terms_of[name]).alias("terms")
        posts = messages.decode_posts(targets[name].read(spark))
        return posts.select(
            lit(name).alias("topic"), "msg_offset", terms, "text", "receivedat"
        )

    return reduce(DataFrame.unionByName, map(read_routed_posts, routes))


def export_quotes_as_messages(
    spark: SparkSession, archive_dir: str, target: Topic | None = None
) -> DataFrame:
    """Publish the stored quotes in the wire format for replay elsewhere, and return the published messages."""
    workspace = Workspace(spark, archive_dir)
    topic = _resolve_target_topic(workspace, target)
    topic.publish(
        messages.encode_quotes(ensure_min_parallelism(workspace.archive.quotes(), "id"))
    )
    return messages.parse_quote_wire_fields(topic.read(spark))


def _store_and_quarantine(
    decoded: DataFrame, table: Table, quarantine: Table
) -> DataFrame:
    with cached(decoded):
        table.append(messages.filter_valid_messages(decoded))
        quarantine.append(messages.rejected(decoded))
    return quarantine.read().select("msg_offset", "reason", "value")


def quarantine_quote_messages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load valid quote messages into the quote table and return the quarantined ones with their rejection reasons."""
    workspace = Workspace(spark, archive_dir)
    decoded = with_processed_at(
        messages.decode_quotes(workspace.archive.messages_to_decode(QUOTE_TOPIC))
    )
    return _store_and_quarantine(
        decoded, workspace.store.quotes, workspace.store.rejected_quotes
    )


def quarantine_post_messages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load valid post messages into the post table and return the quarantined ones with their rejection reasons."""
    workspace = Workspace(spark, archive_dir)
    decoded = mark_unscored(
        messages.decode_posts(workspace.archive.messages_to_decode(POST_TOPIC))
    )
    return _store_and_quarantine(
        decoded, workspace.store.posts, workspace.store.rejected_posts
    )


def feed_quality_by_hour(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count rejected, duplicate, late and early messages per feed and hour, to detect a failing feed client."""
    archive = Archive(spark, archive_dir)
    quotes = messages.decode_quotes(archive.messages_to_decode(QUOTE_TOPIC))
    posts = messages.decode_posts(archive.messages_to_decode(POST_TOPIC))
    return audit_feed(
        quotes, "quotes", messages.QUOTE_IDENTITY, QUOTE_GRACE
    ).unionByName(audit_feed(posts, "posts", messages.POST_IDENTITY, POST_GRACE))


def decode_post_fields(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archive all 29 declared fields of each post message in a typed table for future ad hoc analysis."""
    workspace = Workspace(spark, archive_dir)
    decoded = messages.decode_all_post_fields(
        workspace.archive.messages_to_decode(POST_TOPIC)
    )
    table = workspace.table(
        TableSpec(
            "post_fields",
            decoded.schema,
            key=("appendedat", "msg_offset"),
            time="appendedat",
        )
    )
    table.append(decoded)
    return table.read().drop("appendedat")
