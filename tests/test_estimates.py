"""Check that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, timestamp_seconds, when

from tests.compare import run_sql, collect_sorted_tuples
from tickmood.operators.monitoring import compute_delay_percentiles
from tickmood.operators.vocabulary import estimate_vocabulary_growth
from tickmood.plans import (
    live_tables,
    live_tables_sql,
    monitoring,
    monitoring_sql,
    text,
    text_sql,
)


def assert_frequent_tokens(reported: list[tuple], exact_counts: Counter) -> None:
    """Check the reported frequent tokens against ``exact_counts``, which is keyed by hour and token."""
    hourly_totals = Counter()
    for (hour, _), count in exact_counts.items():
        hourly_totals[hour] += count
    for hour, token, token_count, estimate in reported:
        assert token_count == hourly_totals[hour]
        assert exact_counts[hour, token] >= 0.008 * token_count
        assert abs(estimate - exact_counts[hour, token]) <= 0.002 * token_count
    keys = [row[:2] for row in reported]
    assert len(keys) == len(set(keys))
    assert {
        key
        for key, count in exact_counts.items()
        if 100 * count >= hourly_totals[key[0]]
    } <= set(keys)


def test_frequent_words(spark, archive_dir):
    exact = run_sql(archive_dir, live_tables_sql.HOURLY_TOKEN_COUNTS)
    exact_counts = Counter(
        {(row["timestamp"], row["token"]): row["uses"] for row in exact}
    )
    assert_frequent_tokens(
        collect_sorted_tuples(live_tables.stream_frequent_words(spark, archive_dir)),
        exact_counts,
    )


def test_delay_percentiles(spark, archive_dir):
    exact = {
        (row["feed"], row["timestamp"]): row
        for row in run_sql(archive_dir, monitoring_sql.HOURLY_DELAYS)
    }
    estimated = collect_sorted_tuples(monitoring.delay_percentiles(spark, archive_dir))
    assert len(estimated) == len(exact)
    for feed, hour, n, *estimates in estimated:
        delays = exact[feed, hour]["delays"]
        assert n == len(delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n + 1)
            assert (
                delays[max(min_rank, 1) - 1] <= estimate <= delays[min(max_rank, n) - 1]
            )


def test_delay_percentiles_for_high_volume_hour_across_partitions(spark):
    num_rows = 1_000_003
    timings = spark.range(num_rows, numPartitions=64).selectExpr(
        "'quotes' feed", "now() time", f"id * 7919 % {num_rows} delay"
    )
    _, _, _, *estimates = compute_delay_percentiles(timings).first()
    assert estimates == pytest.approx([0.5, 0.95, 0.99], abs=0.001)


def test_vocabulary_sizes(spark, archive_dir):
    exact = [
        tuple(row.values()) for row in run_sql(archive_dir, text_sql.VOCABULARY_SIZES)
    ]
    estimated = collect_sorted_tuples(text.vocabulary_size_estimate(spark, archive_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_vocabulary_accumulates_across_slices_and_days_without_words(
    spark, as_if_large
):
    day = col("id") % 10
    words = when(day.isin(0, 4), array()).otherwise(
        array(col("id").cast("string"), lit("common"))
    )
    posts = spark.range(500_000).select(
        timestamp_seconds(day * 86_400).alias("timestamp"), words.alias("words")
    )
    expected = [
        50_000 * days_with_words for days_with_words in (0, 1, 2, 3, 3, 4, 5, 6, 7, 8)
    ]
    assert [
        row[-1] for row in collect_sorted_tuples(estimate_vocabulary_growth(posts))
    ] == pytest.approx(expected, rel=0.05)
