"""Load, scan, audit and repair the stored tables."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tickmood.functions import times
from tickmood.jobs import compaction, recovery, retention
from tickmood.ml.registry import read_model
from tickmood.operators.audit import audit_tables
from tickmood.operators.lookup import join_lookup
from tickmood.operators.messages import DEFAULT_SYMBOL, QUOTE_NUMBERS
from tickmood.operators.trend import get_high_water_mark, filter_by_symbol
from tickmood.plans.workspace import Workspace
from tickmood.schemas import (
    LONG,
    POSTS,
    QUOTE_SUMMARIES,
    QUOTES,
    STRING,
    TREND,
    TableSpec,
    columns,
)
from tickmood.session import is_local_mode, create_local_df, run_concurrently
from tickmood.sources.archive import POST_TOPIC, QUOTE_TOPIC, Archive
from tickmood.sources.database import DatabaseTable
from tickmood.sources.tables import Table

# Default time range for the quote scan.
SCAN_START = times.utc("2024-03-05 14:00")
SCAN_END = times.utc("2024-03-07 00:00")

# Default reference time for compaction and default cutoff for quote retention.
COMPACT_AT = times.utc("2024-03-07 23:58:20")
RETENTION_CUTOFF = times.utc("2024-03-06 00:00")

DATABASE_URL_SETTING = "spark.tickmood.database.url"


def _summarize_table_by_day(table: Table) -> DataFrame:
    return (
        table.read()
        .groupBy(
            lit(table.spec.name).alias("table_name"),
            times.utc_day("timestamp").alias("utc_day"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def write_time_partitioned_store(
    spark: SparkSession, archive_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load quotes, posts and trend into tables partitioned by day, and return daily statistics for the written data.

    Loading into the same ``store_dir`` again overwrites the tables.
    """
    workspace = Workspace(spark, archive_dir, store_dir)
    sources = [
        (QUOTES, workspace.archive.quotes()),
        (POSTS, workspace.archive.posts()),
        (TREND, workspace.archive.trend()),
    ]
    tables = run_concurrently(
        spark, (partial(workspace.table(spec).replace, df) for spec, df in sources)
    )
    return reduce(DataFrame.unionByName, map(_summarize_table_by_day, tables))


def scan_quote_range(
    spark: SparkSession,
    archive_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Write quotes partitioned by day, then read one symbol from ``start`` to ``end`` using partition pruning."""
    workspace = Workspace(spark, archive_dir)
    return filter_by_symbol(
        workspace.table(QUOTES).replace(workspace.archive.quotes()).read(start, end),
        symbol,
    )


def database_append_and_scan(
    spark: SparkSession,
    archive_dir: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the posts to a database table twice to simulate a retry, then read the table back.

    ``url`` defaults to the session's ``spark.tickmood.database.url``; ``options`` holds the credentials. If no URL
    is configured, a local-mode session falls back to the embedded Derby database that ships with Spark.
    """
    workspace = Workspace(spark, archive_dir)
    url = (
        url
        or spark.conf.get(DATABASE_URL_SETTING, None)
        or _embedded_database_url(spark, workspace.folder)
    )
    table = DatabaseTable(spark, url, POSTS, options).create()
    for _ in range(2):
        table.append_missing(workspace.archive.posts())
    return table.read()


def _embedded_database_url(spark: SparkSession, base_dir: str) -> str:
    location = urlparse(base_dir)
    if not is_local_mode(spark) or location.scheme not in ("", "file"):
        raise RuntimeError(
            f"executors cannot share an embedded database; set {DATABASE_URL_SETTING}"
        )
    return f"jdbc:derby:{location.path}/database;create=true"


def audit_stored_tables(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count duplicates, missing processing timestamps and invalid rows in the three stored tables."""
    archive = Archive(spark, archive_dir)
    return audit_tables(archive.quotes(), archive.posts(), archive.trend())


def replay_quotes_into_store(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recover from a lost checkpoint: replay the whole quote topic and insert only the quotes that are missing."""
    workspace = Workspace(spark, archive_dir)
    workspace.table(QUOTES).replace(workspace.archive.quotes())
    inserted = recovery.replay_quotes(
        workspace.archive.messages_to_decode(QUOTE_TOPIC), workspace.store
    )
    return inserted.select("msg_offset", "timestamp", *QUOTE_NUMBERS, "symbol")


def replay_posts_into_store(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recover from a lost checkpoint: replay the whole post topic and insert only the posts that are missing."""
    workspace = Workspace(spark, archive_dir)
    workspace.table(POSTS).replace(workspace.archive.posts())
    inserted = recovery.replay_posts(
        workspace.archive.messages_to_decode(POST_TOPIC), workspace.store
    )
    return inserted.select("msg_offset", "timestamp", "receivedat", "text")


def backfill_predictions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score the posts that were stored while no model was loaded, and return all posts with a ``backfilled`` flag."""
    workspace = Workspace(spark, archive_dir)
    posts = workspace.table(POSTS).replace(workspace.archive.posts())
    updated = recovery.backfill_predictions(posts, read_model(workspace.archive))
    return (
        posts.read()
        .select("id", "timestamp", "processedat", "prediction")
        .join(updated.select("id", lit(True).alias("backfilled")), "id", "left")
        .fillna({"backfilled": False})
    )


def compact_store(
    spark: SparkSession,
    archive_dir: str,
    now: datetime = COMPACT_AT,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    num_batches: int = 8,
) -> DataFrame:
    """Append quotes and posts in batches to simulate ingestion, then compact the small files of completed days.

    The tables are partitioned by day only. Returns every stored row with its partition's file count before and
    after compaction.
    """
    workspace = Workspace(spark, archive_dir)

    def load_and_compact(spec: TableSpec, df: DataFrame) -> DataFrame:
        table = workspace.table(replace(spec, hourly=False))
        for batch_index in range(num_batches):
            table.append(df.filter(pmod("id", lit(num_batches)) == batch_index))
        counts_before = {day: len(table.data_files(day)) for day in table.days()}
        compaction.compact(table, now, target_bytes)
        file_counts = [
            (day, count, len(table.data_files(day)))
            for day, count in counts_before.items()
        ]
        file_counts_df = create_local_df(
            spark, file_counts, columns(day=STRING, files_before=LONG, files_after=LONG)
        )
        stored_df = table.read().withColumn(
            "day", times.utc_day("timestamp").cast("string")
        )
        return join_lookup(stored_df, file_counts_df, "day").withColumn(
            "table_name", lit(spec.name)
        )

    sources = [(QUOTES, workspace.archive.quotes()), (POSTS, workspace.archive.posts())]
    quotes, posts = run_concurrently(
        spark, (partial(load_and_compact, *source) for source in sources)
    )
    is_completed_day = times.utc_day("timestamp") < times.utc_day(
        times.timestamp_literal(now)
    )
    data_columns = [
        "id",
        "timestamp",
        "receivedat",
        "processedat",
        *QUOTE_NUMBERS,
        "symbol",
        "text",
        "prediction",
    ]
    combined_df = quotes.unionByName(posts, allowMissingColumns=True)
    return combined_df.select(
        "table_name",
        *data_columns,
        is_completed_day.alias("ended"),
        "files_before",
        "files_after",
    )


def retire_old_quotes(
    spark: SparkSession, archive_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Replace quotes before ``cutoff`` with per-minute rollups, and return a retention summary per symbol and day."""
    workspace = Workspace(spark, archive_dir)
    quotes = workspace.table(QUOTES).replace(workspace.archive.quotes())
    summaries = workspace.table(QUOTE_SUMMARIES)
    retention.roll_up_expired_quotes(
        quotes,
        summaries,
        cutoff,
        trend_mark=get_high_water_mark(workspace.archive.trend()),
    )
    return retention.summarize_daily_retention(quotes.read(), summaries.read())
