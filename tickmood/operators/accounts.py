"""Post authorship and per-account accuracy of price direction predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    schema_of_variant,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import VariantType

from tickmood.functions import json_values as js
from tickmood.functions import times
from tickmood.operators.lookup import join_lookup
from tickmood.operators.messages import filter_valid_messages, decode_posts
from tickmood.schemas import columns

_USER_SCHEMA = columns(id=VariantType(), screen_name=VariantType())


def decode_posts_with_accounts(messages: DataFrame) -> DataFrame:
    """Decode valid posts with their ``author``, ``screen_name`` and ``reposted`` (the original author's id)."""

    def parse_account_id(user: Column) -> Column:
        return when(schema_of_variant(user["id"]) == "BIGINT", user["id"].cast("long"))

    def parse_author(user: Column) -> Column:
        return struct(
            parse_account_id(user).alias("author"),
            js.STRING.converted(user["screen_name"]).alias("screen_name"),
        )

    repost_type = js.FieldType(
        columns(user=_USER_SCHEMA), lambda status: parse_account_id(status["user"])
    )
    posts = decode_posts(
        messages,
        user=("user", js.FieldType(_USER_SCHEMA, parse_author)),
        reposted=("retweeted_status", repost_type),
    )
    return filter_valid_messages(posts).select(
        "id", "post_id", "timestamp", "text", "user.*", "reposted"
    )


def compute_account_stats(scored: DataFrame, trend: DataFrame) -> DataFrame:
    """Return one row of statistics per account that posted or was reposted in ``scored``.

    Posts are deduplicated, keeping the first delivery. The screen name comes from the account's latest post. Posts
    and reposts are counted in one aggregation, so high-volume accounts are partially aggregated before the shuffle.
    """
    delivery = struct(
        "id", "timestamp", "prediction", "author", "screen_name", "reposted"
    )
    deliveries = scored.groupBy("post_id", when(isnull("post_id"), col("id")))
    deduplicated = deliveries.agg(F.min(delivery).alias("first")).select("first.*")
    by_minute = deduplicated.withColumn("timestamp", times.bucket_start("timestamp"))
    labelled = join_lookup(
        by_minute, trend.select("timestamp", "asktrend"), "timestamp", how="left"
    )

    is_author = col("role") == 0
    return (
        labelled.select(
            "*", posexplode(array("author", "reposted")).alias("role", "account_id")
        )
        .filter(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            max_by("screen_name", when(is_author, col("id"))).alias("screen_name"),
            count_if(is_author).alias("posts"),
            count_if(~is_author).alias("reposts_received"),
            count_if(is_author & isnotnull("asktrend")).alias("labelled"),
            count_if(is_author & (col("prediction") == col("asktrend"))).alias("hits"),
        )
        .withColumn("hit_rate", try_divide("hits", "labelled"))
    )
