"""Many-to-one lookup joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from tickmood.session import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Estimated size of a row with a few numeric and timestamp columns, including hash table overhead.
_NARROW_ROW_BYTES = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table with a few fixed-width columns.

    The lookup is counted first. If it is small enough, it is broadcast to avoid shuffling ``df``.
    """
    if lookup.count() * _NARROW_ROW_BYTES <= max_broadcast_bytes:
        return df.join(broadcast(lookup), join_key, how)
    return join_large_lookup(
        df, lookup, join_key, how, max_broadcast_bytes=max_broadcast_bytes
    )


def join_large_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    row_bytes: int = _NARROW_ROW_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup of any size. ``row_bytes`` is the lookup's row size excluding the key.

    Hot keys use a broadcast join and the rest use a sort-merge join. A key is hot if its share of ``df`` exceeds
    the share of ``max_broadcast_bytes`` that its lookup entry would use. The hot keys therefore always fit within
    the broadcast limit, and no shuffled key is frequent enough to overload a task.
    """
    entry_bytes = octet_length(col(join_key).cast("string")) + row_bytes
    budget_bytes = col("count") * (max_broadcast_bytes / max(df.count(), 1))
    hot_keys = broadcast(
        materialize(
            df.groupBy(join_key)
            .count()
            .filter(budget_bytes > entry_bytes)
            .select(join_key)
        )
    )

    hot_lookup = broadcast(lookup.join(hot_keys, join_key, "left_semi"))
    broadcast_joined = df.join(hot_keys, join_key, "left_semi").join(
        hot_lookup, join_key, how
    )
    merge_joined = df.join(hot_keys, join_key, "left_anti").join(
        lookup.hint("merge"), join_key, how
    )
    return broadcast_joined.unionByName(merge_joined)
