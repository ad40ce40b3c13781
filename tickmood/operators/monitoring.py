"""Pipeline throughput and latency metrics.

Most functions take *timings*, a schema shared by both feeds: ``feed``, ``id``, ``time`` (of receipt) and
``delay`` (from receipt to processing, in microseconds; null if unknown).
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    struct,
)

from tickmood.functions import times
from tickmood.functions.numbers import correlation
from tickmood.functions.times import HOUR, MINUTE, SECOND, as_seconds
from tickmood.operators.ordered import OrderedSeries

# The number of rows over which the dashboard averages each feed's delay.
QUOTE_DELAY_WINDOW_ROWS = 91
POST_DELAY_WINDOW_ROWS = 10


def get_quote_timings(quotes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return timings and ``extra_cols`` for stored quotes. A quote's ``timestamp`` is its receipt time."""
    return _select_timings(quotes, "quotes", "timestamp", extra_cols)


def get_post_timings(posts: DataFrame) -> DataFrame:
    """Return timings for stored posts, based on receipt time rather than publication time."""
    return _select_timings(posts, "posts", "receivedat")


def _select_timings(
    df: DataFrame, feed: str, received_col: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    delay = times.micros_between(received_col, "processedat")
    return df.select(
        lit(feed).alias("feed"),
        "id",
        *extra_cols,
        col(received_col).alias("time"),
        delay.alias("delay"),
    )


def compute_rolling_delay(
    timings: DataFrame,
    frame_rows: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute one feed's rolling ``mean_delay`` in seconds over the last ``frame_rows`` rows within the time range.

    The result is sorted by time. Null delays count towards the frame size but are excluded from the mean.
    """
    in_range = timings.filter(times.in_time_range("time", start, end)).select(
        "id", "time", "delay"
    )
    averaged = OrderedSeries(in_range, order=["time", "id"]).moving_mean(
        "mean_delay", "delay", frame_rows
    )
    return averaged.select(
        "id", "time", as_seconds(col("mean_delay")).alias("mean_delay")
    )


def compute_message_rate(
    timings: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    bucket_width: timedelta = MINUTE,
) -> DataFrame:
    """Count one feed's ``messages`` per time bucket in the range, sorted by time. Empty buckets are omitted."""
    return (
        timings.filter(times.in_time_range("time", start, end))
        .groupBy(times.bucket_start("time", bucket_width).alias("time"))
        .agg(count("*").alias("messages"))
        .orderBy("time")
    )


def _aggregate_by_minute(timings: DataFrame) -> DataFrame:
    return (
        timings.filter(col("time").isNotNull())
        .groupBy("feed", times.bucket_start("time").alias("minute"))
        .agg(
            count("*").alias("messages"),
            count("delay").alias("measured"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def summarize_rates(timings: DataFrame) -> DataFrame:
    """Return each feed's mean and peak messages per non-empty minute, and when the peak first occurred."""
    peak_sort_key = struct(-col("messages"), "minute")
    return (
        _aggregate_by_minute(timings)
        .groupBy("feed")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("minute_count"),
            avg("messages").alias("mean_rate"),
            F.max("messages").alias("peak_rate"),
            min_by("minute", peak_sort_key).alias("peak_time"),
        )
    )


def delay_summary(timings: DataFrame, feed: str) -> DataFrame:
    """Return one row with a feed's mean and maximum delay in seconds, even if the feed is empty."""
    return timings.filter(col("feed") == feed).agg(
        lit(feed).alias("feed"),
        count("*").alias("messages"),
        count("delay").alias("measured"),
        as_seconds(avg("delay")).alias("mean_delay"),
        as_seconds(F.max("delay")).alias("max_delay"),
    )


def compute_delay_percentiles(
    timings: DataFrame, bucket_width: timedelta = HOUR, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate p50, p95 and p99 delays in seconds per feed and time bucket, using mergeable sketches."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(
        "delay", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        timings.filter(col("delay").isNotNull())
        .groupBy("feed", times.bucket_start("time", bucket_width).alias("timestamp"))
        .agg(
            count("*").alias("measured"),
            *(
                as_seconds(estimates[index]).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def detect_delay_spikes(
    timings: DataFrame, threshold: timedelta = 2 * SECOND
) -> DataFrame:
    """Find runs of consecutive minutes in which a feed's mean delay exceeded ``threshold``."""
    slow_minutes = _aggregate_by_minute(timings).filter(
        col("mean_delay") > times.micros(threshold)
    )
    numbered = OrderedSeries(slow_minutes, order=["feed", "minute"]).numbered(
        "position"
    )
    # Gaps and islands: minute and position increase together within a run, so their difference identifies it.
    run_id = times.bucket_number("minute") - col("position")
    return (
        numbered.groupBy("feed", run_id.alias("run"))
        .agg(
            F.min("minute").alias("start_time"),
            count("*").alias("minute_count"),
            F.sum("measured").alias("measured"),
            as_seconds(F.max("max_delay")).alias("max_delay"),
        )
        .drop("run")
    )


def compute_rate_delay_correlation(timings: DataFrame) -> DataFrame:
    """Compute the correlation between per-minute message rate and mean delay for each feed and day."""
    return (
        _aggregate_by_minute(timings)
        .filter(col("measured") > 0)
        .groupBy("feed", times.utc_day("minute").alias("utc_day"))
        .agg(
            count("*").alias("minute_count"),
            correlation(col("messages"), col("mean_delay")).alias("correlation"),
        )
    )


def detect_outages(timings: DataFrame, threshold: timedelta = 2 * MINUTE) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive messages of each feed.

    Such a gap cannot fit inside a bucket of that width, so only each bucket's first and last timestamps are needed.
    """
    bucket_bounds = (
        timings.filter(col("time").isNotNull())
        .groupBy("feed", times.bucket_number("time", threshold).alias("bucket"))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )
    with_previous = OrderedSeries(bucket_bounds, order=["feed", "bucket"]).running(
        {"previous": (F.max, struct("feed", "last_time"))}, include_current=False
    )
    gap = times.micros_between("previous.last_time", "first_time")
    return with_previous.filter(
        (col("previous.feed") == col("feed")) & (gap > times.micros(threshold))
    ).select(
        "feed",
        col("previous.last_time").alias("last_seen"),
        col("first_time").alias("resumed_at"),
        as_seconds(gap).alias("gap_seconds"),
    )


def compute_delivery_lag_histogram(posts: DataFrame) -> DataFrame:
    """Build a histogram of publication-to-receipt lag in whole seconds, with the cumulative share of posts."""
    lag = times.floor_divide(
        times.micros_between("timestamp", "receivedat"), times.micros(SECOND)
    )
    received = posts.filter(col("receivedat").isNotNull())
    histogram = OrderedSeries(
        received.groupBy(lag.alias("lag_seconds")).agg(count("*").alias("posts")),
        ["lag_seconds"],
    )
    total = histogram.rows.agg(F.sum("posts")).scalar()
    return histogram.running({"so_far": (F.sum, col("posts"))}).select(
        "lag_seconds", "posts", (col("so_far") / total).alias("cumulative_share")
    )
