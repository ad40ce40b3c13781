"""Retention job that limits quote table growth by rolling up expired quotes into per-minute summaries."""

from datetime import datetime
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rtrim, when

from tickmood.functions import times
from tickmood.functions.numbers import tick_remainder, is_finite, to_ticks
from tickmood.operators.messages import DEFAULT_SYMBOL
from tickmood.operators.trend import (
    SUM_COLUMNS,
    sum_rollup_exprs,
    mean_ask,
    get_pending_range,
)
from tickmood.session import run_concurrently
from tickmood.sources.tables import (
    ParquetTable,
    PartitionReplacement,
    commit_replacements,
)


def roll_up_expired_quotes(
    quotes: ParquetTable,
    summaries: ParquetTable,
    cutoff: datetime,
    trend_mark: datetime | None,
    symbol: str = DEFAULT_SYMBOL,
) -> list[str]:
    """Replace quotes before ``cutoff`` with one summary per symbol and minute, and return the days rewritten.

    Quotes for ``symbol`` after the trend's high-water mark, ``trend_mark``, are retained for the next refresh. Each
    daily partition is replaced atomically across both tables, so a failure cannot lose or double-count quotes.
    Late-arriving quotes for an expired minute are merged into its summary on the next run.
    """
    is_pending = (rtrim("symbol") == symbol) & times.in_time_range(
        "timestamp", *get_pending_range(trend_mark, None)
    )
    is_expired = (col("timestamp") < times.timestamp_literal(cutoff)) & ~is_pending

    def roll_up_partition(day: str) -> bool:
        quote_files = quotes.data_files(day)
        summary_files = summaries.data_files(day)
        quotes_df = quotes.read_files(day, quote_files)
        if quotes_df.filter(is_expired).isEmpty():
            return False
        summaries_df = summaries.read_files(day, summary_files).drop("avgaskprice")
        by_minute = (
            _to_partial_aggregates(quotes_df.filter(is_expired), "retired")
            .unionByName(summaries_df)
            .groupBy("symbol", "timestamp")
        )
        merged_df = by_minute.agg(
            F.sum("retired").alias("retired"), *sum_rollup_exprs()
        ).withColumn("avgaskprice", _mean_ask_or_null())
        retained_df = (
            quotes_df.filter(~is_expired)
            .hint("rebalance")
            .sortWithinPartitions(*quotes.spec.key)
        )
        commit_replacements(
            PartitionReplacement(quotes, day, quote_files, retained_df),
            PartitionReplacement(summaries, day, summary_files, merged_df),
        )
        return True

    summaries.create()
    days = [
        day
        for day in quotes.days()
        if day <= (times.utc(cutoff) - times.MICROSECOND).date().isoformat()
    ]
    return list(
        compress(
            days,
            run_concurrently(
                quotes.spark, (partial(roll_up_partition, day) for day in days)
            ),
        )
    )


def summarize_daily_retention(
    quotes_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Count retained quotes, summary rows and rolled-up quotes per symbol and day, with their overall mean ask."""
    combined_df = _to_partial_aggregates(quotes_df, "kept").unionByName(
        summaries_df, allowMissingColumns=True
    )
    daily_df = combined_df.groupBy(
        "symbol", times.utc_day("timestamp").alias("utc_day")
    ).agg(
        count("kept").alias("kept_quotes"),
        count("retired").alias("summary_rows"),
        coalesce(F.sum("retired"), lit(0)).alias("retired_quotes"),
        *sum_rollup_exprs(),
    )
    return daily_df.withColumn("avgaskprice", _mean_ask_or_null()).drop(*SUM_COLUMNS)


def _to_partial_aggregates(quotes_df: DataFrame, count_col: str) -> DataFrame:
    """Map each quote to a partial aggregate for its minute, with ``count_col`` set to 1. Sums skip non-finite asks."""
    ask = when(is_finite("askprice"), col("askprice")).otherwise(0.0)
    return quotes_df.select(
        rtrim("symbol").alias("symbol"),
        times.bucket_start("timestamp").alias("timestamp"),
        lit(1).cast("long").alias(count_col),
        is_finite("askprice").cast("long").alias("quotes"),
        to_ticks(ask).alias("ask_ticks"),
        tick_remainder(ask).alias("ask_remainder"),
    )


def _mean_ask_or_null() -> Column:
    return when(col("quotes") > 0, mean_ask())
