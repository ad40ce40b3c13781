"""Incremental refresh and repair of the trend table for a single symbol."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickmood.functions import times
from tickmood.jobs.identifiers import assign_unused_ids
from tickmood.operators.messages import DEFAULT_SYMBOL
from tickmood.operators.trend import (
    get_high_water_mark,
    compute_minute_trend,
    get_pending_range,
    filter_priced_quotes,
)
from tickmood.session import materialize
from tickmood.sources.tables import ParquetTable, Table

RangeReader = Callable[[datetime | None, datetime | None], DataFrame]


def refresh_trend(
    trend: Table,
    read_quotes: RangeReader,
    now: datetime | None,
    symbol: str = DEFAULT_SYMBOL,
    last_appended: datetime | None = None,
) -> DataFrame:
    """Append and return the minutes after the table's high-water mark that have closed by ``now``.

    Only quotes for those minutes are read, via ``read_quotes(start, end)``. The high-water mark comes from the table
    itself, so no minute is written twice, even after a failed run. If ``now`` is None, all minutes count as closed.
    A caller that is the table's only writer can pass its ``last_appended`` minute to avoid scanning earlier rows.
    """
    existing_df = trend.read(start=last_appended)
    quotes_df = filter_priced_quotes(
        read_quotes(*get_pending_range(get_high_water_mark(existing_df), now)), symbol
    )
    new_df = assign_unused_ids(
        materialize(compute_minute_trend(quotes_df)),
        times.bucket_number("timestamp"),
        existing_df,
    )
    trend.append(new_df.withColumn("run_at", times.timestamp_literal(now)))
    return new_df


def repair_trend(
    trend: ParquetTable, quotes_df: DataFrame, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Recompute the trend from ``quotes_df``, including late-arriving quotes, and upsert it into the table.

    Returns each recomputed minute with its ``outcome``, 'inserted' or 'replaced', and whether its flag ``flipped``.
    Replaced rows keep their ids, and unchanged daily partitions are not rewritten.
    """
    existing_df = trend.read()
    previous_df = existing_df.select(
        "timestamp", struct("id", "asktrend", "avgaskprice").alias("old")
    )
    joined_df = materialize(
        compute_minute_trend(filter_priced_quotes(quotes_df, symbol)).join(
            previous_df, "timestamp", "left"
        )
    )

    is_flipped = col("asktrend") != col("old.asktrend")
    changed_df = joined_df.filter(
        col("old").isNull()
        | is_flipped
        | (col("avgaskprice") != col("old.avgaskprice"))
    )
    with_ids_df = assign_unused_ids(
        changed_df, times.bucket_number("timestamp"), existing_df
    )
    trend.upsert(with_ids_df.withColumn("id", coalesce("old.id", "id")))
    return joined_df.select(
        "timestamp",
        when(col("old").isNull(), "inserted").otherwise("replaced").alias("outcome"),
        coalesce(is_flipped, lit(False)).alias("flipped"),
    )
