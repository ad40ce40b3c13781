"""Price trend computation: whether the mean ask held or rose from one time bucket to the next.

Trends are derived from partial aggregates (*sums*): one row per bucket with ``quotes``, ``ask_ticks`` and
``ask_remainder``. These are combined before the shuffle, so high-volume symbols or minutes do not cause skew. They are
also additive, so they can be rolled up into wider buckets and merged across streaming batches.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    pmod,
    rtrim,
    signum,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

from tickmood.functions import times
from tickmood.functions.numbers import (
    TICKS_PER_UNIT,
    tick_remainder,
    is_finite,
    mean_price,
    to_ticks,
)
from tickmood.functions.times import MINUTE

SUM_COLUMNS = ("quotes", "ask_ticks", "ask_remainder")


def filter_by_symbol(quotes: DataFrame, symbol: str | None) -> DataFrame:
    """Filter stored quotes to ``symbol``, if given, and trim the symbol column's padding."""
    if symbol is not None:
        # The prefix predicate can be pushed down to the scan; a predicate on the trimmed symbol cannot.
        quotes = quotes.filter(
            col("symbol").startswith(symbol) & (rtrim("symbol") == symbol)
        )
    return quotes.withColumn("symbol", rtrim("symbol"))


def filter_priced_quotes(quotes: DataFrame, symbol: str | None = None) -> DataFrame:
    """Apply ``filter_by_symbol`` and keep only quotes with a finite ask, which can be averaged."""
    return filter_by_symbol(quotes, symbol).filter(is_finite("askprice"))


def aggregate_ask_sums(
    quotes: DataFrame,
    by: Sequence[str] = (),
    width: timedelta = MINUTE,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the sums and ``extra_aggs`` for each non-empty bucket; ``timestamp`` is the bucket's start."""
    price = col("askprice")
    return quotes.groupBy(
        *by, times.bucket_start("timestamp", width).alias("timestamp")
    ).agg(
        count("*").alias("quotes"),
        F.sum(to_ticks(price)).alias("ask_ticks"),
        F.sum(tick_remainder(price)).alias("ask_remainder"),
        *extra_aggs,
    )


def sum_rollup_exprs() -> list[Column]:
    """Return the aggregate expressions that roll up several rows of sums into one."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def mean_ask(prefix: str = "") -> Column:
    """Return the mean ask price from the sum columns whose names start with ``prefix``."""
    return mean_price(
        col(f"{prefix}ask_ticks"), col(f"{prefix}ask_remainder"), col(f"{prefix}quotes")
    )


def compute_bucket_means(
    quotes: DataFrame, by: Sequence[str] = (), width: timedelta = MINUTE
) -> DataFrame:
    """Compute the quote count and unweighted mean ask per bucket."""
    return aggregate_ask_sums(quotes, by, width).select(
        *by, "timestamp", "quotes", mean_ask().alias("avgaskprice")
    )


def pair_with_next_bucket(
    sums: DataFrame, by: Sequence[str] = (), width_minutes: Column | int = 1
) -> DataFrame:
    """Add the sums of the immediately following bucket to each bucket as ``next_`` columns.

    Buckets before a gap are dropped. Each row is keyed by both its own bucket start and the previous one, which
    scans the input once and avoids a window over an entire symbol.
    """
    exploded = sums.withColumn("_ahead", explode(lit([0, 1]))).withColumn(
        "timestamp",
        times.shift_timestamp("timestamp", -MINUTE, col("_ahead") * width_minutes),
    )
    pivot_exprs = [
        F.max(when(col("_ahead") == offset, col(name))).alias(prefix + name)
        for offset, prefix in enumerate(["", "next_"])
        for name in SUM_COLUMNS
    ]
    return (
        exploded.groupBy(*by, "timestamp")
        .agg(*pivot_exprs)
        .dropna(subset=["quotes", "next_quotes"])
    )


def direction_of_mean() -> Column:
    """For a ``pair_with_next_bucket`` row, return 1 if the next mean is higher, -1 if lower and 0 if equal.

    Ticks are cross-multiplied for an exact comparison. Doubles are used only for prices that overflow the tick range.
    """
    remainder = greatest(
        F.abs("ask_remainder") / col("quotes"),
        F.abs("next_ask_remainder") / col("next_quotes"),
    )
    exact_diff = try_subtract(
        try_multiply("next_ask_ticks", "quotes"),
        try_multiply("ask_ticks", "next_quotes"),
    )
    return signum(
        coalesce(
            when(remainder < 1 / TICKS_PER_UNIT, exact_diff),
            mean_ask("next_") - mean_ask(),
        )
    )


def trend_from_sums(
    sums: DataFrame, by: Sequence[str] = (), width_minutes: Column | int = 1
) -> DataFrame:
    """Compute trend rows from sums. ``asktrend`` is true if the next bucket's mean is at least the current one's."""
    return pair_with_next_bucket(sums, by, width_minutes).select(
        *by,
        "timestamp",
        (direction_of_mean() >= 0).alias("asktrend"),
        mean_ask().alias("avgaskprice"),
    )


def compute_minute_trend(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the next-minute trend, with one row per minute where both that minute and the next have quotes."""
    return trend_from_sums(aggregate_ask_sums(quotes, by), by)


def compute_trend_by_width(
    quotes: DataFrame, widths_in_minutes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the trend at several bucket widths, all rolled up from a single pass over the quotes."""
    keys = [*by, "width_minutes"]
    minutes_into_bucket = pmod(times.bucket_number("timestamp"), col("width_minutes"))
    sums = (
        aggregate_ask_sums(quotes, by)
        .withColumn("width_minutes", explode(lit(sorted(set(widths_in_minutes)))))
        .groupBy(
            *keys,
            times.shift_timestamp("timestamp", -MINUTE, minutes_into_bucket).alias(
                "timestamp"
            ),
        )
        .agg(*sum_rollup_exprs())
    )
    return trend_from_sums(sums, keys, col("width_minutes"))


def get_high_water_mark(trend: DataFrame) -> datetime | None:
    """Return the latest minute of a stored trend, after which the next refresh resumes."""
    return times.from_micros(trend.agg(unix_micros(F.max("timestamp"))).first()[0])


def get_pending_range(
    high_water_mark: datetime | None, now: datetime | None
) -> tuple[datetime | None, datetime | None]:
    """Return the inclusive time range of pending quotes: after the high-water mark and before the open minute.

    If ``high_water_mark`` is None there is no lower bound. If ``now`` is None every minute is treated as closed.
    """
    return (
        None if high_water_mark is None else high_water_mark + MINUTE,
        None if now is None else times.start_of_minute(now) - times.MICROSECOND,
    )


def filter_stored_as_of(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quotes that a job running at ``as_of`` would have found in the table."""
    return quotes.filter(
        coalesce("processedat", "timestamp") <= times.timestamp_literal(as_of)
    )


def extend_trend(
    trend: DataFrame, quotes: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Union a stored trend with the rows that an incremental refresh from ``quotes`` would add."""
    pending = quotes.filter(
        times.in_time_range(
            "timestamp", *get_pending_range(get_high_water_mark(trend), now)
        )
    )
    new_rows = compute_minute_trend(pending)
    return trend.select(*new_rows.columns).unionByName(new_rows)


def summarize_backlog(trend: DataFrame, quotes: DataFrame, now: datetime) -> DataFrame:
    """Return a single row describing how far a stored trend lags behind ``quotes`` and ``now``."""
    high_water_mark = get_high_water_mark(trend)
    pending = quotes.filter(
        times.in_time_range("timestamp", *get_pending_range(high_water_mark, now))
    )
    return pending.agg(
        times.timestamp_literal(high_water_mark).alias("mark"),
        count("*").alias("pending_quotes"),
        count_distinct(times.bucket_number("timestamp")).alias("pending_minutes"),
        lit(
            None
            if high_water_mark is None
            else int((times.utc(now) - high_water_mark) / MINUTE)
        )
        .cast("long")
        .alias("minutes_behind"),
    )
