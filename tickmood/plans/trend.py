"""Mean prices and the trend derived from them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickmood.functions import times
from tickmood.jobs import trend_upkeep
from tickmood.operators import prices, trend
from tickmood.operators.messages import (
    DEFAULT_SYMBOL,
    filter_valid_messages,
    decode_quotes,
)
from tickmood.operators.trend import filter_priced_quotes
from tickmood.plans.workspace import Workspace
from tickmood.schemas import SYMBOL_TREND, TIMESTAMP, TREND
from tickmood.sources.archive import QUOTE_TOPIC, Archive

# Default run timestamps for a single refresh and for scheduled refreshes.
REFRESH_AT = times.utc("2024-03-07 23:58:20")
SCHEDULE = tuple(times.utc(f"2024-03-{day:02d} 00:00:30") for day in (5, 6, 7, 8))

SCHEDULED_TREND = TREND.extended("scheduled_trend", run_at=TIMESTAMP)


def _make_range_reader(quotes: DataFrame) -> trend_upkeep.RangeReader:
    return lambda start, end: quotes.filter(
        times.in_time_range("timestamp", start, end)
    )


def minute_mean_ask(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the quote count and mean ask price per symbol and minute."""
    return trend.compute_bucket_means(
        filter_priced_quotes(Archive(spark, archive_dir).quotes()), by=["symbol"]
    )


def refresh_trend(
    spark: SparkSession,
    archive_dir: str,
    now: datetime = REFRESH_AT,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Append the minutes that have closed by ``now`` to a copy of the stored trend, and return the new rows."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(TREND).replace(workspace.archive.trend())
    return trend_upkeep.refresh_trend(
        table, _make_range_reader(workspace.archive.quotes()), now, symbol
    ).drop("id")


def refresh_trend_scheduled(
    spark: SparkSession,
    archive_dir: str,
    schedule: Sequence[datetime] = SCHEDULE,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Build the trend from scratch, refreshing at each time in ``schedule`` with the quotes stored as of that time."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(SCHEDULED_TREND)
    quotes = workspace.archive.quotes()
    for run_at in schedule:
        trend_upkeep.refresh_trend(
            table,
            _make_range_reader(trend.filter_stored_as_of(quotes, run_at)),
            run_at,
            symbol,
        )
    return table.read().drop("id")


def repair_trend(
    spark: SparkSession, archive_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Upsert a trend recomputed from all quotes into a copy of the stored trend, and report each minute's outcome."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.table(TREND).replace(workspace.archive.trend())
    outcomes = trend_upkeep.repair_trend(table, workspace.archive.quotes(), symbol)
    return (
        table.read()
        .drop("id")
        .join(outcomes, "timestamp", "left")
        .fillna({"outcome": "kept", "flipped": False})
    )


def trend_backlog(
    spark: SparkSession,
    archive_dir: str,
    now: datetime = REFRESH_AT,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Report the stored trend's lag as of ``now``, with its high-water mark and the number of pending quotes."""
    archive = Archive(spark, archive_dir)
    return trend.summarize_backlog(
        archive.trend(), filter_priced_quotes(archive.quotes(), symbol), now
    )


def rebuild_trend_by_symbol(
    spark: SparkSession, archive_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the full next-minute trend for every symbol, overwriting any existing one in ``store_dir``."""
    workspace = Workspace(spark, archive_dir, store_dir)
    rebuilt_trend = trend.compute_minute_trend(
        filter_priced_quotes(workspace.archive.quotes()), by=["symbol"]
    )
    return workspace.table(SYMBOL_TREND).replace(rebuilt_trend).read()


def trend_by_bucket_width(
    spark: SparkSession,
    archive_dir: str,
    widths_in_minutes: Sequence[int] = (5, 15, 60),
) -> DataFrame:
    """Compute each symbol's trend over wider time buckets, for use as longer-horizon prediction targets."""
    return trend.compute_trend_by_width(
        filter_priced_quotes(Archive(spark, archive_dir).quotes()),
        widths_in_minutes,
        by=["symbol"],
    )


def minute_price_bars(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build one-minute OHLC bars of the ask price for each symbol, with the mean spread."""
    return prices.build_price_bars(
        filter_priced_quotes(Archive(spark, archive_dir).quotes())
    )


def late_quote_effect(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the minutes whose mean was affected by late quotes, showing the cost of never revising the trend."""
    return prices.measure_late_quote_effect(
        filter_priced_quotes(Archive(spark, archive_dir).quotes())
    )


def grace_period_effect(
    spark: SparkSession,
    archive_dir: str,
    graces_in_seconds: Sequence[int] = (1, 10, 60, 600, 3600),
) -> DataFrame:
    """Compare candidate grace periods for the streaming trend by dropped quotes, missing rows and incorrect flags."""
    quotes = filter_valid_messages(
        decode_quotes(Archive(spark, archive_dir).messages_to_decode(QUOTE_TOPIC))
    )
    return prices.measure_grace_period_effect(quotes, graces_in_seconds)


def price_move_after_post(
    spark: SparkSession, archive_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the ask at each post's timestamp and a minute later, as a finer-grained check of the per-minute label."""
    archive = Archive(spark, archive_dir)
    return prices.compute_price_moves(
        archive.posts(), filter_priced_quotes(archive.quotes(), symbol)
    )
