"""Check running and moving aggregates against plain Python on series spanning multiple slices and blocks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import collect_records, collect_sorted_tuples
from tickmood.operators.lookup import join_lookup
from tickmood.operators.ordered import OrderedSeries
from tickmood.schemas import LONG, columns
from tickmood.session import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = columns(key=LONG, id=LONG, value=LONG)


@pytest.fixture(scope="module")
def rows():
    """Return sorted rows, about half with one hot key, including nulls and values whose sum overflows a long."""
    rng = random.Random(3)
    values = [None, None, -7, 0, 300_000, 2**62]
    return sorted(
        (rng.choice([40, rng.randrange(300)]), row_id, rng.choice(values))
        for row_id in range(35_000)
    )


@pytest.fixture
def shuffled(spark, rows):
    return create_local_df(spark, random.Random(4).sample(rows, len(rows)), SCHEMA)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def trailing_means(values, frame_rows):
    for end in range(1, len(values) + 1):
        non_null_values = [
            value
            for value in values[max(end - frame_rows, 0) : end]
            if value is not None
        ]
        yield (
            float(sum(non_null_values)) / len(non_null_values)
            if non_null_values
            else None
        )


def test_partitions_are_balanced_despite_key_skew(shuffled):
    assert max_partition_fraction(OrderedSeries(shuffled, ["key", "id"]).rows) < 0.25


def test_rows_are_numbered_in_order(shuffled, rows):
    numbered_df = OrderedSeries(shuffled, ["key", "id"]).numbered("position")
    assert collect_sorted_tuples(numbered_df, "position", "id") == [
        (position, row[1]) for position, row in enumerate(rows)
    ]


def test_running_aggregates_continue_across_slices(shuffled, rows):
    series = OrderedSeries(shuffled, ["key", "id"])
    ids = [row[1] for row in rows]
    running_sum_df = series.running({"so_far": (F.sum, col("id"))})
    assert [row[-1] for row in collect_sorted_tuples(running_sum_df)] == list(
        accumulate(ids)
    )
    preceding_max_df = series.running(
        {"so_far": (F.max, col("id"))}, include_current=False
    )
    assert [row[-1] for row in collect_sorted_tuples(preceding_max_df)] == [
        None,
        *accumulate(ids[:-1], max),
    ]


@pytest.mark.parametrize("frame_rows", [1, 3, 91])
def test_moving_mean_spans_blocks_and_returns_sorted_rows(shuffled, rows, frame_rows):
    actual = collect_records(
        OrderedSeries(shuffled, ["key", "id"]).moving_mean("mean", "value", frame_rows)
    )
    assert [row["id"] for row in actual] == [row[1] for row in rows]
    expected = list(trailing_means([row[2] for row in rows], frame_rows))
    assert [row["mean"] for row in actual] == expected


def test_nulls_count_toward_window_size_but_are_excluded_from_mean(spark):
    series = OrderedSeries(
        create_local_df(
            spark, [(0, *row) for row in enumerate([None, 1, 2, None, 6])], SCHEMA
        ),
        ["id"],
    )
    assert [
        row["mean"] for row in collect_records(series.moving_mean("mean", "value", 3))
    ] == [None, 1, 1.5, 1.5, 4]


def test_moving_mean_resets_for_each_key(shuffled, rows):
    actual = collect_records(
        OrderedSeries(shuffled, ["key", "id"]).moving_mean(
            "mean", "value", 91, by=["key"]
        )
    )
    grouped_values = (
        [row[2] for row in group] for _, group in groupby(rows, key=lambda row: row[0])
    )
    expected = [
        mean for values in grouped_values for mean in trailing_means(values, 91)
    ]
    assert [row["mean"] for row in actual] == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_matches_plain_join_and_mitigates_skew(spark, shuffled, how):
    lookup_df = spark.range(0, 400, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = join_lookup(shuffled, lookup_df, "key", how, max_broadcast_bytes=1000)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        shuffled.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.35
