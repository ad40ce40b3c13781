"""Profit and loss backtesting of trades based on the stored predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, unix_micros, when

from tickmood.functions import times
from tickmood.functions.numbers import tick_remainder, is_finite, mean_price, to_ticks
from tickmood.operators.ordered import OrderedSeries
from tickmood.operators.signals import count_votes_by_minute


def build_trade_signals(posts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build a majority-vote signal per minute (ties go long), priced at the first quote of the next minute.

    Predictions are bucketed by processing time, not publication time. Buys execute at the ask and sells at the bid.
    Signals with no quote to trade at are dropped.
    """
    votes = count_votes_by_minute(
        posts.select(col("processedat").alias("timestamp"), "prediction").dropna()
    )
    is_long = 2 * col("up_votes") >= col("votes")
    signals = votes.select(
        times.shift_timestamp("timestamp", times.MINUTE).alias("minute"),
        is_long.alias("is_long"),
    )
    first_quotes = (
        quotes.filter(is_finite("bidprice") & (least("askprice", "bidprice") > 0))
        .groupBy(times.bucket_start("timestamp").alias("minute"))
        .agg(F.min(struct("timestamp", "id", "askprice", "bidprice")).alias("quote"))
    )
    price = when(col("is_long"), col("quote.askprice")).otherwise(col("quote.bidprice"))
    trades = signals.join(first_quotes, "minute")
    return trades.select(
        col("quote.timestamp").alias("opened_at"), "is_long", price.alias("open_price")
    )


def build_positions(posts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build one-unit positions from the trade signals, given the priced ``quotes`` of one symbol.

    Each signal reversal closes the current position and opens the opposite one, so the last position stays open.
    Profits are exact on prices rounded to eight decimals.
    """
    signals = OrderedSeries(build_trade_signals(posts, quotes), order=["opened_at"])
    with_previous = signals.running(
        {"previous": (F.max, struct("opened_at", "is_long"))}, include_current=False
    )
    reversals = with_previous.filter(
        ~col("is_long").eqNullSafe(col("previous.is_long"))
    ).drop("previous")

    descending = OrderedSeries(
        reversals.withColumn("age", -unix_micros("opened_at")), order=["age"]
    )
    positions = descending.running(
        {"next": (F.min, struct("opened_at", "open_price"))}, include_current=False
    )
    open_price = col("open_price")
    close_price = col("next.open_price")
    sign = when(col("is_long"), 1).otherwise(-1)
    profit_ticks = sign * (to_ticks(close_price) - to_ticks(open_price))
    overflow = sign * (_overflow_price(close_price) - _overflow_price(open_price))

    def realized_profit(tick_sum: Column, remainder: Column) -> Column:
        return when(close_price.isNotNull(), mean_price(tick_sum, remainder, lit(1)))

    totals = OrderedSeries(positions, order=["opened_at"]).running(
        {"gains": (F.sum, profit_ticks), "oversizes": (F.sum, overflow)}
    )
    return totals.select(
        "opened_at",
        when(col("is_long"), "long").otherwise("short").alias("side"),
        "open_price",
        col("next.opened_at").alias("closed_at"),
        close_price.alias("close_price"),
        realized_profit(profit_ticks, overflow).alias("profit"),
        realized_profit(col("gains"), col("oversizes")).alias("total_profit"),
    )


def _overflow_price(price: Column) -> Column:
    """Return the price if it is too large to represent in ticks, otherwise 0."""
    return when(tick_remainder(price) >= 1, price).otherwise(0.0)
