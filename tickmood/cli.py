"""Command-line interface for the streaming service and the store maintenance jobs."""

import argparse
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickmood.functions import times
from tickmood.jobs import compaction, recovery, retention, trend_upkeep
from tickmood.ml.embedding import VECTOR_SIZE
from tickmood.ml.promotion import promote_if_better
from tickmood.ml.registry import get_current_version, load_model
from tickmood.ml.training import UntrainableError, train_and_save
from tickmood.operators import monitoring
from tickmood.operators.audit import audit_tables
from tickmood.operators.labels import training_rows
from tickmood.operators.messages import DEFAULT_KEYWORDS, DEFAULT_SYMBOL
from tickmood.operators.trend import get_high_water_mark
from tickmood.schemas import QUOTE_SUMMARIES
from tickmood.session import build_session
from tickmood.sources.database import DEFAULT_CONNECTIONS
from tickmood.sources.store import Store
from tickmood.sources.tables import ParquetTable, Table
from tickmood.sources.topics import open_topic
from tickmood.streaming import relay
from tickmood.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    processing_time_trigger,
    await_queries,
)
from tickmood.streaming.service import LiveService

Command = Callable[[SparkSession, argparse.Namespace], None]

# Read credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {"user": "TICKMOOD_DB_USER", "password": "TICKMOOD_DB_PASSWORD"}


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _pair(text: str) -> tuple[str, str]:
    default_name, actual_name = text.split("=")
    return default_name, actual_name


def _plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"tickmood.plans.{name.replace('.', ':')}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"tickmood.plans has no job {name}") from error


_TOPIC_OPTION = {
    "required": True,
    "type": open_topic,
    "help": "a folder, or kafka://host:port/topic",
}
_OPTIONS = {
    "--quotes": _TOPIC_OPTION,
    "--posts": _TOPIC_OPTION,
    "--feed": _TOPIC_OPTION,
    "--target": _TOPIC_OPTION,
    "--store": {"required": True, "help": "a folder, or a jdbc: address"},
    "--table": {
        "type": _pair,
        "action": "append",
        "metavar": "USUAL=ACTUAL",
        "help": "a table's name in this store",
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "per database table (default: %(default)s)",
    },
    "--route": {
        "required": True,
        "nargs": "+",
        "action": "append",
        "help": "a topic and its terms; repeatable",
    },
    "--file-megabytes": {
        "type": int,
        "default": 256,
        "help": "the size of merged files (default: %(default)s)",
    },
    "--cutoff": {
        "required": True,
        "type": times.utc,
        "help": "the ISO time before which quotes are retired",
    },
    "--model": {
        "required": True,
        "help": "the folder of the saved models, which may not exist yet",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the streams keep their progress",
    },
    "--symbol": {
        "default": DEFAULT_SYMBOL,
        "help": "the instrument to follow (default: %(default)s)",
    },
    "--keyword": {
        "action": "append",
        "help": f"a term to track; repeatable (default: {' '.join(DEFAULT_KEYWORDS)})",
    },
    "--now": {
        "type": times.utc,
        "help": "the clock as an ISO time (default: the current time)",
    },
    "--batch-every": {
        "type": _seconds,
        "default": "0",
        "help": "seconds between micro-batches (default: no pause)",
    },
    "--refresh-every": {
        "type": _seconds,
        "default": "60",
        "help": "seconds between trend refreshes (default: 60)",
    },
    "--retrain-every": {
        "type": _seconds,
        "help": "seconds between retrainings (default: never)",
    },
    "--follow-models": {
        "action": "store_true",
        "help": "switch to each newly saved model without a restart",
    },
    "--record-batches": {
        "action": "store_true",
        "help": "log each batch's speed, backlog and delay in the store",
    },
    "--vector-size": {
        "type": int,
        "default": VECTOR_SIZE,
        "help": "numbers per word vector (default: %(default)s)",
    },
    "--min-count": {
        "type": int,
        "default": 0,
        "help": "uses that a word needs to get a vector (default: none)",
    },
    "--job": {
        "required": True,
        "type": _plan,
        "help": "a job of tickmood.plans, such as trend.minute_mean_ask",
    },
    "--archive": {
        "required": True,
        "help": "the folder with the exported topics, tables and model",
    },
    "--start": {
        "type": times.utc,
        "help": "the first instant of the range, as an ISO time (default: open)",
    },
    "--end": {
        "type": times.utc,
        "help": "the last instant of the range, as an ISO time (default: open)",
    },
    "--output": {
        "help": "a new folder for the result as Parquet (default: print its first rows)"
    },
    "--drain": {
        "action": "store_true",
        "help": "process what the sources hold now, then exit",
    },
    "--verbose": {"action": "store_true", "help": "print each published message"},
}


class UsageError(Exception):
    """Raised when a command cannot run against the given store or model."""


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    credentials = {
        option: os.environ[name]
        for option, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Store(
        spark, args.store, credentials, dict(args.table or []), args.connections
    )


def _require_updatable(table: Table) -> ParquetTable:
    if not isinstance(table, ParquetTable):
        raise UsageError("this command updates rows, which needs a store in a folder")
    return table


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest both topics, score the posts and keep the trend current."""
    service = LiveService(
        args.quotes,
        args.posts,
        _open_store(spark, args),
        args.checkpoint,
        model_location=args.model,
        symbol=args.symbol,
        refresh_interval=args.refresh_every,
        retrain_interval=args.retrain_every,
        follow_models=args.follow_models,
        record_batches=args.record_batches,
    )
    if args.drain:
        service.drain()
        service.refresh(times.utc_now())
    else:
        service.start(processing_time_trigger(args.batch_every)).wait()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the stored posts and trend, print the hold-out accuracy and save the model."""
    store = _open_store(spark, args)
    hyperparams = {"size": args.vector_size, "min_count": args.min_count}
    train_and_save(
        store.posts.read(), store.trend.read(), args.model, **hyperparams
    ).metrics.show()


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a candidate and promote it only if it outperforms the current model on the latest labelled day."""
    if get_current_version(spark, args.model) is None:
        raise UsageError(f"there is no model at {args.model}")
    store = _open_store(spark, args)
    promote_if_better(
        training_rows(store.posts.read(), store.trend.read()), args.model
    ).show()


def relay_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relay one symbol's quotes from a feed to a topic."""
    feed_df = args.feed.stream(spark)
    trigger = AVAILABLE_NOW_TRIGGER if args.drain else LIVE_TRIGGER
    await_queries(
        *relay.publish_quotes(
            feed_df, args.target, args.checkpoint, args.symbol, trigger, args.verbose
        )
    )


def relay_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relay the posts that mention a keyword from a feed to a topic."""
    feed_df = args.feed.stream(spark)
    trigger = AVAILABLE_NOW_TRIGGER if args.drain else LIVE_TRIGGER
    keywords = args.keyword or DEFAULT_KEYWORDS
    await_queries(
        *relay.publish_posts(
            feed_df, args.target, args.checkpoint, keywords, trigger, args.verbose
        )
    )


def route_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route posts from a feed to multiple topics by matching words, phrases, tags or mentions."""
    routes = {
        address: relay.Route(terms, open_topic(address))
        for address, *terms in args.route
    }
    await_queries(
        relay.publish_routed(
            args.feed.stream(spark),
            routes,
            args.checkpoint,
            AVAILABLE_NOW_TRIGGER if args.drain else LIVE_TRIGGER,
        )
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in past daily partitions. Safe to run while the service is running."""
    store = _open_store(spark, args)
    now = args.now or times.utc_now()
    num_days = sum(
        len(
            compaction.compact(
                _require_updatable(table), now, args.file_megabytes << 20
            )
        )
        for table in store.tables()
    )
    print(f"compacted {num_days} days")


def retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up expired quotes into per-minute summaries, retaining quotes that the trend still needs."""
    store = _open_store(spark, args)
    quotes_table = _require_updatable(store.quotes)
    high_water_mark = get_high_water_mark(store.trend.read())
    days = retention.roll_up_expired_quotes(
        quotes_table,
        store.table(QUOTE_SUMMARIES),
        args.cutoff,
        high_water_mark,
        args.symbol,
    )
    print(f"retired quotes of {len(days)} days")


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files superseded by compaction or retention, which can be deleted."""
    store = _open_store(spark, args)
    for table in [*store.tables(), store.table(QUOTE_SUMMARIES)]:
        for path in _require_updatable(table).superseded_files():
            print(path)


def refresh_trend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append closed one-minute windows to the trend table."""
    store = _open_store(spark, args).create()
    appended_df = trend_upkeep.refresh_trend(
        store.trend, store.quotes.read, args.now or times.utc_now(), args.symbol
    )
    print(f"appended {appended_df.count()} minutes")


def repair_trend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the trend table from all quotes, including late arrivals."""
    store = _open_store(spark, args)
    outcomes_df = trend_upkeep.repair_trend(
        _require_updatable(store.trend), store.quotes.read(), args.symbol
    )
    outcomes_df.groupBy("outcome", "flipped").count().show()


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay both topics from the earliest offset and insert records missing from the store."""
    store = _open_store(spark, args).create()
    print(
        f"inserted {recovery.replay_quotes(args.quotes.read(spark), store).count()} quotes"
    )
    print(
        f"inserted {recovery.replay_posts(args.posts.read(spark), store).count()} posts"
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the stored posts that have no prediction."""
    model = load_model(spark, args.model)
    if model is None:
        raise UsageError(f"there is no model at {args.model}")
    print(
        f"scored {recovery.backfill_predictions(_require_updatable(_open_store(spark, args).posts), model).count()} posts"
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count stored rows that are duplicated, missing timestamps or invalid."""
    store = _open_store(spark, args)
    audit_tables(store.quotes.read(), store.posts.read(), store.trend.read()).show(
        truncate=False
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the rolling delay and per-minute message rate for both feeds."""
    store = _open_store(spark, args)
    # Read all posts: they are partitioned by publication time but reported by receipt time, which can be arbitrarily later.
    feeds = {
        "quote": (
            monitoring.get_quote_timings(store.quotes.read(args.start, args.end)),
            monitoring.QUOTE_DELAY_WINDOW_ROWS,
        ),
        "post": (
            monitoring.get_post_timings(store.posts.read()),
            monitoring.POST_DELAY_WINDOW_ROWS,
        ),
    }
    for feed, (timings_df, window_rows) in feeds.items():
        _write_or_show(
            monitoring.compute_rolling_delay(
                timings_df, window_rows, args.start, args.end
            ),
            f"{feed}_delay",
            args.output,
        )
        _write_or_show(
            monitoring.compute_message_rate(timings_df, args.start, args.end),
            f"{feed}_rate",
            args.output,
        )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an end-to-end job on an archive."""
    _write_or_show(args.job(spark, args.archive), args.job.__name__, args.output)


def _write_or_show(df: DataFrame, name: str, output: str | None) -> None:
    if output:
        df.write.parquet(f"{output}/{name}")
    else:
        print(name)
        df.show(truncate=40)


_COMMANDS: dict[Command, str] = {
    serve: "--quotes --posts --store --table --connections --model --checkpoint --symbol --batch-every --refresh-every"
    " --retrain-every --follow-models --record-batches --drain",
    train: "--store --table --connections --model --vector-size --min-count",
    promote: "--store --table --connections --model",
    relay_quotes: "--feed --target --checkpoint --symbol --drain --verbose",
    relay_posts: "--feed --target --checkpoint --keyword --drain --verbose",
    route_posts: "--feed --route --checkpoint --drain",
    dashboard: "--store --table --connections --start --end --output",
    refresh_trend: "--store --table --connections --symbol --now",
    repair_trend: "--store --table --connections --symbol",
    replay: "--quotes --posts --store --table --connections",
    backfill: "--store --table --connections --model",
    compact: "--store --table --connections --now --file-megabytes",
    retire: "--store --table --connections --cutoff --symbol",
    superseded: "--store --table --connections",
    audit: "--store --table --connections",
    run: "--job --archive --output",
}


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, setting ``command`` to the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="tickmood", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("tickmood")
    logger.setLevel(logging.INFO)
    try:
        args.command(build_session(f"tickmood {args.command.__name__}"), args)
    except (UsageError, UntrainableError) as error:
        logger.error("%s", error)
        return 1
    return 0
