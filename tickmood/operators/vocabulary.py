"""Text analytics for posts: keyword matching, word statistics and vocabulary growth."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    posexplode_outer,
    size,
    sort_array,
    try_divide,
)

from tickmood.functions import times
from tickmood.functions.text import matched_terms
from tickmood.functions.times import HOUR
from tickmood.operators.ordered import OrderedSeries

# 2**14 registers give a standard error of 0.8%, in HyperLogLog sketches of at most 16 kB.
_SKETCH_BITS = 14


def filter_by_keywords(posts: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return the posts that contain any of ``terms`` as a whole word, with the matches in a ``terms`` column."""
    matches = F.filter(
        array(matched_terms("text", terms)), lambda matched: size(matched) > 0
    )
    # Exploding drops the posts without a match; a filter would tokenize each text a second time.
    return posts.withColumn("terms", explode(matches))


def compute_word_statistics(labelled_posts: DataFrame) -> DataFrame:
    """Compute the occurrence count, post count and lift towards label 1 for each word in the ``words`` column."""
    up_share = labelled_posts.agg(avg("label")).scalar()
    # In a post's sorted words, the first occurrence of a word differs from the preceding element. Counting these
    # avoids a distinct count of posts, so the shuffle scales with distinct words rather than occurrences.
    is_first_occurrence = ~col("word").eqNullSafe(get("sorted", col("place") - 1))
    return (
        labelled_posts.select("label", sort_array("words").alias("sorted"))
        # With a plain explode, Spark would infer a non-empty array filter that stems every post a second time.
        .select("*", posexplode_outer("sorted").alias("place", "word"))
        .filter(isnotnull("word"))
        .select("word", "label", is_first_occurrence.alias("first_use"))
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            count_if("first_use").alias("posts"),
            count_if(col("first_use") & (col("label") == 1)).alias("up_posts"),
        )
        .withColumn("lift", try_divide(col("up_posts") / col("posts"), up_share))
    )


def compute_oov_stats(embedded_posts: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Count out-of-vocabulary words, and posts with no in-vocabulary words, per time bucket."""
    return (
        embedded_posts.groupBy(
            times.bucket_start("timestamp", width).alias("timestamp")
        )
        .agg(
            count("*").alias("posts"),
            F.sum("word_count").alias("word_count"),
            F.sum(col("word_count") - col("known_count")).alias("unknown_count"),
            count_if(col("known_count") == 0).alias("blind_posts"),
        )
        .select(
            "timestamp",
            "posts",
            "word_count",
            "unknown_count",
            try_divide("unknown_count", "word_count").alias("unknown_share"),
            "blind_posts",
        )
    )


def estimate_vocabulary_growth(posts: DataFrame) -> DataFrame:
    """Count occurrences of ``words`` per day and estimate the daily and cumulative number of distinct words."""
    daily = (
        posts.select(
            times.utc_day("timestamp").alias("utc_day"),
            explode_outer("words").alias("word"),
        )
        .groupBy("utc_day")
        .agg(
            count("word").alias("word_count"),
            hll_sketch_agg("word", _SKETCH_BITS).alias("day_sketch"),
        )
    )
    cumulative = OrderedSeries(daily, order=["utc_day"]).running(
        {"total_sketch": (hll_union_agg, col("day_sketch"))}
    )
    return cumulative.select(
        "utc_day",
        "word_count",
        hll_sketch_estimate("day_sketch").alias("day_vocabulary"),
        hll_sketch_estimate("total_sketch").alias("total_vocabulary"),
    )
