"""Exact price arithmetic and statistics that handle degenerate input.

Prices arrive as strings with eight decimal places and are stored as doubles. Floating-point sums depend on row order
and can make an unchanged price look like a decrease, so prices are summed as integer *ticks* of 1e-8 instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    covar_pop,
    format_string,
    lit,
    lpad,
    signum,
    stddev_pop,
    try_divide,
    when,
)

PRICE_DECIMALS = 8
TICKS_PER_UNIT = 10**PRICE_DECIMALS

# Below this limit a double has single-tick precision, so the slow double-to-decimal cast can be skipped.
_FAST_PRICE_LIMIT = 1e7
# Prices at or above this limit have too many digits to sum as decimals without overflow.
_EXACT_PRICE_LIMIT = 1e20


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def _round_to_ticks(price: Column) -> Column:
    return (price * TICKS_PER_UNIT + signum(price) * 0.5).cast("long")


def to_ticks(price: Column) -> Column:
    """Convert a finite price to integer ticks, or return 0 if it is too large to represent in ticks."""
    abs_price = F.abs(price)
    return (
        when(
            abs_price < _FAST_PRICE_LIMIT, _round_to_ticks(price).cast("decimal(28,0)")
        )
        .when(
            abs_price < _EXACT_PRICE_LIMIT,
            (price.cast("decimal(28,8)") * TICKS_PER_UNIT).cast("decimal(28,0)"),
        )
        .otherwise(0)
    )


def tick_remainder(price: Column) -> Column:
    """Return the part of a finite price not captured by ``to_ticks``. This is exactly 0 for any ordinary price."""
    abs_price = F.abs(price)
    return (
        when(
            abs_price < _FAST_PRICE_LIMIT,
            price - _round_to_ticks(price) / TICKS_PER_UNIT,
        )
        .when(abs_price < _EXACT_PRICE_LIMIT, 0.0)
        .otherwise(price)
    )


def mean_price(tick_sum: Column, remainder_sum: Column, count: Column) -> Column:
    """Compute the mean of ``count`` prices from the sums of their ``to_ticks`` and ``tick_remainder`` values."""
    return (
        tick_sum.cast("double") / (count * float(TICKS_PER_UNIT))
        + remainder_sum / count
    )


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format the integer ``value`` with a decimal point before its last ``scale`` digits."""
    abs_value = F.abs(value)
    divisor = lit(10**scale)
    return concat(
        when(value < 0, "-").otherwise(""),
        call_function("div", abs_value, divisor).cast("string"),
        lit("."),
        lpad((abs_value % divisor).cast("string"), scale, "0"),
    )


def format_price(price: Column) -> Column:
    """Format a finite price to match the feed: exactly eight decimal places and no exponent."""
    return when(
        F.abs(price) < _FAST_PRICE_LIMIT,
        format_fixed_point(_round_to_ticks(price), PRICE_DECIMALS),
    ).otherwise(format_string(f"%.{PRICE_DECIMALS}f", price))


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation as an aggregate. Return null if either column is constant, where ``corr`` would fail."""
    both_have_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        both_have_variance,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )
