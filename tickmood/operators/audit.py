"""Data quality checks for feed health and for table constraints that Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    when,
)

from tickmood.functions import times
from tickmood.functions.numbers import is_finite
from tickmood.functions.times import HOUR, MINUTE
from tickmood.schemas import MAX_SYMBOL_LENGTH, POSTS, QUOTES, TREND, TableSpec

_METADATA_COLUMNS = {"id", "processedat", "prediction"}


def audit_tables(quotes: DataFrame, posts: DataFrame, trend: DataFrame) -> DataFrame:
    """Return the number of failing rows for each table and check."""
    return _stack(audit_quotes(quotes), audit_posts(posts), audit_trend(trend))


def audit_quotes(quotes: DataFrame) -> DataFrame:
    """Count quotes that are duplicated, lack ``processedat``, have a negative delay or have a bad price or symbol."""

    def is_valid_price(price_col: str) -> Column:
        return is_finite(price_col) & (col(price_col) > 0)

    row_checks = {
        **_build_timestamp_checks(received="timestamp"),
        "bad_price": ~(is_valid_price("askprice") & is_valid_price("bidprice")),
        "long_symbol": length(rtrim("symbol")) > MAX_SYMBOL_LENGTH,
    }
    return _build_report(
        QUOTES,
        *_build_duplicate_checks(quotes, QUOTES),
        _count_failing_rows(quotes, row_checks),
    )


def audit_posts(posts: DataFrame) -> DataFrame:
    """Count posts that are duplicated, lack ``processedat`` or have a negative processing delay."""
    return _build_report(
        POSTS,
        *_build_duplicate_checks(posts, POSTS),
        _count_failing_rows(posts, _build_timestamp_checks(received="receivedat")),
    )


def audit_trend(trend: DataFrame) -> DataFrame:
    """Count duplicate minutes and trend flags that are inconsistent with the next minute's stored mean price."""
    next_minute = trend.groupBy(
        times.shift_timestamp("timestamp", -MINUTE).alias("timestamp")
    ).agg(
        F.min("avgaskprice").alias("lowest_next"),
        F.max("avgaskprice").alias("highest_next"),
    )
    mean = col("avgaskprice")
    is_inconsistent = when(col("asktrend"), col("lowest_next") < mean).otherwise(
        col("highest_next") >= mean
    )
    return _build_report(
        TREND,
        _count_duplicates(trend, TREND.key, "repeated_key"),
        _count_failing_rows(
            trend.join(next_minute, "timestamp"), {"wrong_flag": is_inconsistent}
        ),
    )


def audit_feed(
    decoded: DataFrame, feed: str, key_cols: Sequence[str], grace_period: timedelta
) -> DataFrame:
    """Count a topic's decoded messages and their data quality issues per hour of ``appendedat``.

    ``rejected`` counts invalid messages. Among valid ones, ``repeated`` counts duplicates by ``key_cols``, ``late``
    those appended more than ``grace_period`` after their event time, and ``early`` those appended before it.
    """
    is_valid = isnull("reason")
    lag = times.micros_between("timestamp", "appendedat")
    flags = {
        "messages": lit(True),
        "rejected": ~is_valid,
        "late": is_valid & (lag > times.micros(grace_period)),
        "early": is_valid & (lag < 0),
    }
    is_valid_with_key = reduce(and_, map(isnotnull, key_cols), is_valid)
    deliveries = decoded.groupBy(
        *(when(is_valid_with_key, col(name)).alias(name) for name in key_cols),
        times.bucket_start("appendedat", HOUR).alias("hour"),
    ).agg(*(count_if(flag).alias(name) for name, flag in flags.items()))

    # Duplicates are already aggregated by hour, so each window partition has one row per hour the message arrived in.
    is_first_hour = col("hour") == F.min("hour").over(Window.partitionBy(*key_cols))
    duplicate_count = when(isnull(key_cols[0]), 0).otherwise(
        col("messages") - is_first_hour.cast("int")
    )
    return (
        deliveries.withColumn("repeated", duplicate_count)
        .groupBy(lit(feed).alias("feed"), col("hour").alias("timestamp"))
        .agg(*(F.sum(name).alias(name) for name in [*flags, "repeated"]))
    )


def _build_timestamp_checks(received: str) -> dict[str, Column]:
    return {
        "unstamped": col("processedat").isNull(),
        "negative_delay": col("processedat") < col(received),
    }


def _build_duplicate_checks(df: DataFrame, spec: TableSpec) -> list[DataFrame]:
    content_cols = [name for name in spec.schema.names if name not in _METADATA_COLUMNS]
    return [
        _count_duplicates(df, spec.key, "repeated_key"),
        _count_duplicates(df, content_cols, "repeated_content"),
    ]


def _count_duplicates(
    df: DataFrame, columns: Sequence[str], check_name: str
) -> DataFrame:
    duplicate_count = coalesce(F.sum(col("count") - 1), lit(0))
    return (
        df.groupBy(*columns)
        .count()
        .agg(lit(check_name).alias("check_name"), duplicate_count.alias("bad_rows"))
    )


def _count_failing_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        *(
            count_if(is_failing).alias(check_name)
            for check_name, is_failing in checks.items()
        )
    )
    return counts.unpivot([], list(checks), "check_name", "bad_rows")


def _build_report(spec: TableSpec, *results: DataFrame) -> DataFrame:
    return _stack(*results).select(
        lit(spec.name).alias("table_name"), "check_name", "bad_rows"
    )


def _stack(*results: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, results)
