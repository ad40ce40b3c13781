"""Aggregation of stored predictions into price signals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
)

from tickmood.functions import times
from tickmood.functions.numbers import correlation
from tickmood.functions.times import MINUTE
from tickmood.operators.ordered import OrderedSeries
from tickmood.operators.stamps import filter_scored
from tickmood.operators.trend import (
    aggregate_ask_sums,
    direction_of_mean,
    mean_ask,
    pair_with_next_bucket,
)


def count_votes_by_minute(posts: DataFrame) -> DataFrame:
    """Count scored posts (``votes``) and up predictions (``up_votes``) per minute of publication."""
    return (
        filter_scored(posts)
        .groupBy(times.bucket_start("timestamp").alias("timestamp"))
        .agg(count("*").alias("votes"), count_if("prediction").alias("up_votes"))
    )


def count_sliding_window_votes(
    posts: DataFrame, length: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count scored ``posts`` and ``up_posts`` in windows of ``length`` that slide by one minute."""
    if length < MINUTE or length % MINUTE:
        raise ValueError(
            f"a window must be a whole number of minutes long, not {length}"
        )
    window = F.window("timestamp", f"{length // MINUTE} minutes", "1 minute")
    return (
        count_votes_by_minute(posts)
        .groupBy(window.start.alias("window_start"))
        .agg(F.sum("votes").alias("posts"), F.sum("up_votes").alias("up_posts"))
    )


def backtest_majority_vote(posts: DataFrame, trend: DataFrame) -> DataFrame:
    """Predict each minute's direction by majority vote (ties count as up) and compute the running hit rate."""
    predicted_up = 2 * col("up_votes") >= col("votes")
    predictions = (
        count_votes_by_minute(posts)
        .join(trend.select("timestamp", "asktrend"), "timestamp")
        .withColumns(
            {"called_up": predicted_up, "hit": predicted_up == col("asktrend")}
        )
        .drop("asktrend")
    )
    running_totals = OrderedSeries(predictions, order=["timestamp"]).running(
        {"hits": (F.sum, col("hit").cast("long")), "calls": (F.sum, lit(1))}
    )
    return running_totals.select(
        *predictions.columns, (col("hits") / col("calls")).alias("running_hit_rate")
    )


def compute_lead_lag_correlation(
    posts: DataFrame, quotes: DataFrame, max_offset_minutes: int = 10
) -> DataFrame:
    """Correlate per-minute post sentiment and volume with price moves at a range of lead and lag offsets.

    Returns one row per offset; a positive offset means posts lead the price. ``quotes`` must contain a single symbol.
    """
    offsets = explode(
        sequence(lit(-max_offset_minutes), lit(max_offset_minutes))
    ).alias("offset_minutes")
    # Use the exact direction so equal means give a move of 0, rather than floating-point noise that could correlate.
    move = direction_of_mean() * try_divide(
        F.abs(mean_ask("next_") - mean_ask()), mean_ask()
    )
    moves = (
        pair_with_next_bucket(aggregate_ask_sums(quotes))
        .select("timestamp", move.alias("move"))
        .dropna()
    )
    correlations = (
        count_votes_by_minute(posts)
        .select("*", offsets)
        .withColumn(
            "timestamp",
            times.shift_timestamp("timestamp", MINUTE, col("offset_minutes")),
        )
        .join(moves, "timestamp")
        .groupBy("offset_minutes")
        .agg(
            count("*").alias("minute_count"),
            correlation(col("up_votes") / col("votes"), col("move")).alias(
                "mood_correlation"
            ),
            correlation(col("votes"), F.abs("move")).alias("volume_correlation"),
        )
    )
    all_offsets = posts.sparkSession.range(1, numPartitions=1).select(offsets)
    return all_offsets.join(correlations, "offset_minutes", "left").fillna(
        {"minute_count": 0}
    )
