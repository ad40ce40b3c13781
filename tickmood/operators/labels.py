"""Label posts with the price move that followed them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, when, xxhash64

from tickmood.functions import times
from tickmood.functions.text import stemmed_words
from tickmood.operators.lookup import join_lookup
from tickmood.operators.trend import get_high_water_mark

# Seed and training fraction for the train/test split.
HOLDOUT_SEED = 1287638
TRAIN_FRACTION = 0.7


def label_posts(posts: DataFrame, trend: DataFrame) -> DataFrame:
    """Add ``nextminasktrend`` and ``label`` from the trend row for each post's minute; drop unmatched posts.

    Trend rows are aligned to whole minutes, so an equi-join on the publication minute replaces a range join.
    """
    trend_flags = trend.select(
        col("timestamp").alias("_minute"), col("asktrend").alias("nextminasktrend")
    )
    keyed_posts = posts.withColumn("_minute", times.bucket_start("timestamp"))
    return join_lookup(keyed_posts, trend_flags, "_minute").select(
        *posts.columns,
        "nextminasktrend",
        col("nextminasktrend").cast("int").alias("label"),
    )


def training_rows(posts: DataFrame, trend: DataFrame) -> DataFrame:
    """Return labelled posts with their stemmed words. Labelling runs first to avoid stemming dropped posts."""
    return label_posts(posts, trend).select(
        "id", "timestamp", stemmed_words("text").alias("words"), "label"
    )


def split_name(
    post_id: Column | str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> Column:
    """Assign 'train' or 'test' by hashing the id, so the split is independent of row order and partitioning."""
    num_buckets = 1_000_000
    bucket = pmod(xxhash64(lit(seed), post_id), lit(num_buckets))
    return when(bucket < train_fraction * num_buckets, "train").otherwise("test")


def compute_label_coverage(posts: DataFrame, trend: DataFrame) -> DataFrame:
    """Count posts per day that are labelled up or down, pending the next trend refresh, or unlabelled due to gaps."""
    per_minute = posts.groupBy(
        times.bucket_start("timestamp").alias("timestamp")
    ).count()
    is_up = col("asktrend")
    is_pending = coalesce(
        col("timestamp") > times.timestamp_literal(get_high_water_mark(trend)),
        lit(True),
    )
    in_gap = is_up.isNull() & ~is_pending

    def count_posts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        per_minute.join(trend.select("timestamp", "asktrend"), "timestamp", "left")
        .groupBy(times.utc_day("timestamp").alias("utc_day"))
        .agg(
            F.sum("count").alias("posts"),
            count_posts_if(is_up).alias("up_posts"),
            count_posts_if(~is_up).alias("down_posts"),
            count_posts_if(is_pending).alias("waiting_posts"),
            count_posts_if(in_gap).alias("gap_posts"),
            count_if(in_gap).alias("gap_minutes"),
        )
    )
