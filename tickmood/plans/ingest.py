"""Jobs that run streaming ingestion and the live service over the archived topics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tickmood.functions import times
from tickmood.ml.registry import ModelSource
from tickmood.operators.lookup import join_lookup
from tickmood.operators.messages import QUOTE_NUMBERS
from tickmood.plans.workspace import Workspace
from tickmood.streaming import ingest
from tickmood.streaming.batches import AVAILABLE_NOW_TRIGGER, await_queries
from tickmood.streaming.health import get_batch_log_table
from tickmood.streaming.replay import Replay, replay_in_lockstep
from tickmood.streaming.service import LiveService

# Default topic append time at which data collection ends and scoring begins.
ROLLOUT_AT = times.utc("2024-03-08 06:00")


def _msg_offset() -> Column:
    """Alias ``id`` as ``msg_offset``, since an ingested row's id is its message offset."""
    return col("id").alias("msg_offset")


def _run_post_ingest(workspace: Workspace, replay: Replay) -> None:
    """Run post ingestion once, using the model installed at startup, if any."""
    model_source = ModelSource(workspace.store.spark, workspace.model_location)
    await_queries(
        ingest.ingest_posts(
            replay.topic,
            workspace.store,
            workspace.checkpoint,
            model_source,
            AVAILABLE_NOW_TRIGGER,
        )
    )


def _ingest_all_posts(workspace: Workspace) -> DataFrame:
    replay = workspace.post_replay()
    for _ in replay.in_parts():
        _run_post_ingest(workspace, replay)
    return workspace.store.posts.read().select(
        _msg_offset(), "timestamp", "receivedat", "text", "prediction", "processedat"
    )


def _build_live_service(
    workspace: Workspace, quotes: Replay, posts: Replay, **options
) -> LiveService:
    return LiveService(
        quotes.topic,
        posts.topic,
        workspace.store,
        workspace.checkpoint,
        workspace.model_location,
        **options
    )


def ingest_quotes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the quote topic into the quote table, with a restart halfway. Invalid messages are quarantined."""
    workspace = Workspace(spark, archive_dir)
    replay = workspace.quote_replay()
    for _ in replay.in_parts():
        await_queries(
            ingest.ingest_quotes(
                replay.topic,
                workspace.store,
                workspace.checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    return workspace.store.quotes.read().select(
        _msg_offset(), "timestamp", *QUOTE_NUMBERS, "symbol", "processedat"
    )


def ingest_posts_unscored(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest posts before a model exists (cold start), storing them unscored as future training data."""
    return _ingest_all_posts(Workspace(spark, archive_dir))


def ingest_posts_scored(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the post topic through the archived model and store each post with its predicted direction."""
    workspace = Workspace(spark, archive_dir)
    workspace.install_archived_model()
    return _ingest_all_posts(workspace)


def restart_with_model(
    spark: SparkSession, archive_dir: str, rollout_at: datetime = ROLLOUT_AT
) -> DataFrame:
    """Roll out the first model: stop unscored ingestion at ``rollout_at``, install the model and resume."""
    workspace = Workspace(spark, archive_dir)
    replay = workspace.post_replay(order="appendedat")
    for part in replay.split_at(rollout_at):
        if part == 1:
            workspace.install_archived_model()
        _run_post_ingest(workspace, replay)
    return workspace.store.posts.read().select(
        _msg_offset(), "timestamp", "prediction", "processedat"
    )


def run_live_service(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run the full service over both topics, with a restart halfway, and summarize its three tables per minute."""
    workspace = Workspace(spark, archive_dir)
    workspace.install_archived_model()
    quotes = workspace.quote_replay()
    posts = workspace.post_replay()
    service = _build_live_service(workspace, quotes, posts)
    for _ in replay_in_lockstep(spark, quotes.in_parts(), posts.in_parts()):
        service.drain()
    service.refresh(now=None)

    store = workspace.store
    events = store.quotes.read().select("timestamp", lit(True).alias("is_quote"))
    events = events.unionByName(
        store.posts.read().select("timestamp", "prediction"), allowMissingColumns=True
    )
    minute_counts = events.groupBy(
        times.bucket_start("timestamp").alias("timestamp")
    ).agg(
        count("is_quote").alias("quotes"),
        count_if(col("is_quote").isNull()).alias("posts"),
        count_if("prediction").alias("up_posts"),
    )
    return minute_counts.join(store.trend.read().drop("id"), "timestamp", "left")


def collect_train_resume(
    spark: SparkSession, archive_dir: str, train_at: datetime = ROLLOUT_AT
) -> DataFrame:
    """Run the full lifecycle: ingest unscored until ``train_at``, train on the store, restart and score the rest.

    If the collected data is insufficient for training, the remaining posts also stay unscored.
    """
    workspace = Workspace(spark, archive_dir)
    quotes = workspace.quote_replay(order="appendedat")
    posts = workspace.post_replay(order="appendedat")
    service = _build_live_service(workspace, quotes, posts)
    for part in replay_in_lockstep(
        spark, quotes.split_at(train_at), posts.split_at(train_at)
    ):
        service.drain()
        if part == 0:
            service.refresh(train_at)
            service.retrain()
    is_scored = col("prediction").isNotNull().alias("scored")
    return workspace.store.posts.read().select(
        _msg_offset(), "timestamp", is_scored, "prediction"
    )


def retrain_while_scoring(
    spark: SparkSession, archive_dir: str, num_retrains: int = 2
) -> DataFrame:
    """Retrain on the accumulated data after each equal-sized chunk of posts, while both streams keep running.

    Returns every post with its prediction and the ``model_version`` that produced it; both are null until the first
    model exists.
    """
    workspace = Workspace(spark, archive_dir)
    quotes = workspace.quote_replay(order="appendedat")
    posts = workspace.post_replay(order="appendedat")
    service = _build_live_service(
        workspace,
        quotes,
        posts,
        refresh_interval=None,
        follow_models=True,
        record_batches=True,
    )
    retrain_at = posts.cut_points(num_retrains + 1)
    with service.start():
        for part in replay_in_lockstep(
            spark, quotes.split_at(*retrain_at), posts.split_at(*retrain_at)
        ):
            service.catch_up()
            if part < len(retrain_at):
                service.refresh(retrain_at[part])
                service.retrain()
    versions = (
        get_batch_log_table(workspace.store, "posts")
        .read()
        .select("processedat", "model_version")
    )
    posts_with_version = join_lookup(
        workspace.store.posts.read(), versions, "processedat", how="left"
    )
    return posts_with_version.select(
        _msg_offset(), "timestamp", "model_version", "prediction"
    )


def monitor_live_ingest(
    spark: SparkSession, archive_dir: str, num_batches: int = 3
) -> DataFrame:
    """Drain each feed's backlog in about ``num_batches`` batches and report per-batch throughput and latency."""
    workspace = Workspace(spark, archive_dir)
    workspace.install_archived_model()
    topics = (
        replay.as_backlog(num_batches)
        for replay in (
            workspace.quote_replay("appendedat"),
            workspace.post_replay("appendedat"),
        )
    )
    LiveService(
        *topics,
        workspace.store,
        workspace.checkpoint,
        workspace.model_location,
        record_batches=True
    ).drain()
    batch_log = (
        get_batch_log_table(workspace.store, "quotes")
        .read()
        .unionByName(get_batch_log_table(workspace.store, "posts").read())
    )
    return batch_log.orderBy("feed", "batch_id")
