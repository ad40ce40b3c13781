"""Detailed price analytics: OHLC bars, the impact of late quotes and as-of ask prices."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from tickmood.functions import times
from tickmood.functions.numbers import tick_remainder, is_finite, mean_price, to_ticks
from tickmood.functions.times import MINUTE
from tickmood.operators.ordered import OrderedSeries
from tickmood.operators.trend import (
    SUM_COLUMNS,
    sum_rollup_exprs,
    aggregate_ask_sums,
    mean_ask,
    trend_from_sums,
)
from tickmood.session import materialize


def build_price_bars(quotes: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Build OHLC ask bars with the mean spread per symbol and bucket. Timestamp ties are broken by id."""
    ask, bid = col("askprice"), col("bidprice")
    order_key = struct("timestamp", "id")
    # Exclude sub-tick remainders from the spread; only prices that overflow the tick range leave larger ones.
    remainder = tick_remainder(ask) - tick_remainder(bid)
    overflow = when(F.abs(remainder) >= 1, remainder).otherwise(0.0)
    return (
        quotes.filter(is_finite(bid))
        .groupBy("symbol", times.bucket_start("timestamp", width).alias("bar"))
        .agg(
            min_by(ask, order_key).alias("open_ask"),
            F.max(ask).alias("high_ask"),
            F.min(ask).alias("low_ask"),
            max_by(ask, order_key).alias("close_ask"),
            mean_price(
                F.sum(to_ticks(ask) - to_ticks(bid)), F.sum(overflow), count("*")
            ).alias("mean_spread"),
            count("*").alias("quotes"),
        )
        .withColumnRenamed("bar", "timestamp")
    )


def measure_late_quote_effect(quotes: DataFrame) -> DataFrame:
    """Compare the mean ask at close with the final mean for each minute that received quotes after it closed."""
    minute_end = times.shift_timestamp(times.bucket_start("timestamp"), MINUTE)
    flagged = quotes.withColumn(
        "late", coalesce(col("processedat") >= minute_end, lit(False))
    )
    on_time_sums = [
        F.sum(when(~col("late"), col(name))).alias(f"punctual_{name}")
        for name in SUM_COLUMNS
    ]
    return (
        aggregate_ask_sums(flagged, by=["symbol", "late"])
        .groupBy("symbol", "timestamp")
        .agg(
            *sum_rollup_exprs(),
            *on_time_sums,
            F.sum(when(col("late"), col("quotes"))).alias("late_quotes"),
        )
        .filter(col("late_quotes").isNotNull())
        .select(
            "symbol",
            "timestamp",
            "quotes",
            "late_quotes",
            mean_ask("punctual_").alias("mean_at_close"),
            mean_ask().alias("final_mean"),
        )
    )


def measure_grace_period_effect(
    quotes: DataFrame, grace_periods_in_seconds: Sequence[int]
) -> DataFrame:
    """For each candidate grace period, measure how dropping the quotes appended after it would affect a live trend.

    ``late_quotes`` counts the dropped quotes. Of the ``trend_rows`` computed from all quotes, ``missing_rows`` would
    not be written and ``wrong_flags`` would have the opposite direction. Quotes are aggregated once per lateness
    class rather than once per period.
    """
    grace_periods = sorted(set(grace_periods_in_seconds))
    exploded_periods = posexplode(lit(grace_periods)).alias("period", "grace_seconds")
    # An extra period index represents an unbounded grace period, which includes every quote.
    unbounded_period = len(grace_periods)

    lag = times.as_seconds(times.micros_between("timestamp", "appendedat"))
    periods_missed = sum((lag > grace).cast("int") for grace in grace_periods)
    lateness_sums = materialize(
        aggregate_ask_sums(
            quotes.withColumn("missed", periods_missed), by=["symbol", "missed"]
        )
    )
    dropped_count = when(col("missed") > col("period"), col("quotes")).otherwise(0)
    late_counts = (
        lateness_sums.select("*", exploded_periods)
        .groupBy("grace_seconds")
        .agg(F.sum(dropped_count).alias("late_quotes"))
    )

    included_sums = lateness_sums.withColumn(
        "period", explode(sequence("missed", lit(unbounded_period)))
    )
    trends = trend_from_sums(
        included_sums.groupBy("symbol", "period", "timestamp").agg(*sum_rollup_exprs()),
        ["symbol", "period"],
    )
    error_counts = (
        trends.filter(col("period") == unbounded_period)
        .select("symbol", "timestamp", col("asktrend").alias("final"), exploded_periods)
        .join(trends, ["symbol", "period", "timestamp"], "left")
        .groupBy("grace_seconds")
        .agg(
            count("*").alias("trend_rows"),
            count_if(isnull("asktrend")).alias("missing_rows"),
            count_if(col("asktrend") != col("final")).alias("wrong_flags"),
        )
    )
    return late_counts.join(error_counts, "grace_seconds", "left").fillna(0)


def compute_price_moves(
    posts: DataFrame,
    quotes: DataFrame,
    horizon: timedelta = MINUTE,
    max_age: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return the as-of ask at each post's publication time and ``horizon`` later, given the quotes of one symbol.

    The as-of ask comes from the latest quote, provided it is at most ``max_age`` old. Quotes and lookup times are
    unioned into one series and the latest quote is forward-filled, which avoids a range join between each post and
    all nearby quotes.
    """
    asks = quotes.select(
        col("timestamp").alias("at"), lit(False).alias("is_post"), "id", "askprice"
    )
    lookup_times = posts.select(
        "id", "timestamp", explode(lit([0, 1])).alias("later")
    ).withColumns(
        {
            "at": times.shift_timestamp("timestamp", horizon, col("later")),
            "is_post": lit(True),
        }
    )
    series = OrderedSeries(
        asks.unionByName(lookup_times, allowMissingColumns=True),
        order=["at", "is_post", "id"],
    )
    forward_filled = series.running(
        {"latest": (F.max, when(~col("is_post"), struct("at", "id", "askprice")))}
    )
    as_of_ask = when(
        times.micros_between("latest.at", "at") <= times.micros(max_age),
        col("latest.askprice"),
    )
    return (
        forward_filled.filter("is_post")
        .groupBy("id", "timestamp")
        .agg(
            F.max(when(col("later") == 0, as_of_ask)).alias("ask_before"),
            F.max(when(col("later") == 1, as_of_ask)).alias("ask_after"),
        )
        .withColumn("moved_up", col("ask_after") >= col("ask_before"))
    )
