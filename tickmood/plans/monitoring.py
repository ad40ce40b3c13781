"""Dashboard time series and capacity reports for the quote and post feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickmood.functions import times
from tickmood.operators import monitoring
from tickmood.operators.monitoring import (
    POST_DELAY_WINDOW_ROWS,
    QUOTE_DELAY_WINDOW_ROWS,
    get_post_timings,
    get_quote_timings,
)
from tickmood.sources.archive import Archive

# Default dashboard time ranges.
QUOTE_RANGE_START = times.utc("2024-03-04 05:50")
POST_RANGE_START = times.utc("2024-02-27 14:15")
RANGE_END = times.utc("2024-03-07 23:55")


def _load_feed_timings(spark: SparkSession, archive_dir: str) -> DataFrame:
    archive = Archive(spark, archive_dir)
    return get_quote_timings(archive.quotes()).unionByName(
        get_post_timings(archive.posts())
    )


def dashboard_quote_delay(
    spark: SparkSession,
    archive_dir: str,
    start: datetime = QUOTE_RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the 91-quote moving average processing delay in seconds for each quote in the range, ordered by time."""
    timings = get_quote_timings(Archive(spark, archive_dir).quotes())
    return monitoring.compute_rolling_delay(
        timings, QUOTE_DELAY_WINDOW_ROWS, start, end
    ).toDF("id", "time", "delta_prices")


def dashboard_post_delay(
    spark: SparkSession,
    archive_dir: str,
    start: datetime = POST_RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the 10-post moving average processing delay in seconds for each post in the range, ordered by time."""
    timings = get_post_timings(Archive(spark, archive_dir).posts())
    return monitoring.compute_rolling_delay(
        timings, POST_DELAY_WINDOW_ROWS, start, end
    ).toDF("id", "time", "delta_tweets")


def dashboard_quote_rate(
    spark: SparkSession,
    archive_dir: str,
    start: datetime = QUOTE_RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the number of quotes received per minute in the range, ordered by time."""
    timings = get_quote_timings(Archive(spark, archive_dir).quotes())
    return monitoring.compute_message_rate(timings, start, end).toDF(
        "time", "no_prices"
    )


def dashboard_post_rate(
    spark: SparkSession,
    archive_dir: str,
    start: datetime = POST_RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return the number of posts received per minute in the range, ordered by time."""
    timings = get_post_timings(Archive(spark, archive_dir).posts())
    return monitoring.compute_message_rate(timings, start, end).toDF(
        "time", "no_tweets"
    )


def rate_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each feed's mean and peak messages per minute, for cluster sizing."""
    return monitoring.summarize_rates(_load_feed_timings(spark, archive_dir))


def delay_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each feed's mean and maximum processing delay."""
    timings = _load_feed_timings(spark, archive_dir)
    return monitoring.delay_summary(timings, "quotes").unionByName(
        monitoring.delay_summary(timings, "posts")
    )


def delay_percentiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of the processing delay per feed and hour."""
    return monitoring.compute_delay_percentiles(_load_feed_timings(spark, archive_dir))


def delay_spikes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find periods when a feed's per-minute mean delay exceeded two seconds, with their duration and peak delay."""
    return monitoring.detect_delay_spikes(_load_feed_timings(spark, archive_dir))


def rate_delay_correlation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Correlate message rate with delay per feed and day. A positive correlation suggests more workers are needed."""
    return monitoring.compute_rate_delay_correlation(
        _load_feed_timings(spark, archive_dir)
    )


def feed_outages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find each feed's outages of over two minutes, which leave gaps in the trend and the training data."""
    return monitoring.detect_outages(_load_feed_timings(spark, archive_dir))


def post_delivery_lag(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return a histogram of the lag from post publication to receipt, for choosing the allowed lateness."""
    return monitoring.compute_delivery_lag_histogram(
        Archive(spark, archive_dir).posts()
    )
