"""Shared DataFrame helpers for the corpus operators: tokenization, row keys, materialization and skew-safe joins."""

import json
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    translate,
    when,
    xxhash64,
)

from tickmood.session import (
    new_workspace_path,
    settings_changed,
    get_shuffle_partitions,
)
from tickmood.sources.files import remove_owned_dir

Materializer = Callable[[DataFrame], DataFrame]

# A word is a run of digits, lower-case ASCII letters and non-ASCII characters. Java matches this
# three times as fast as the equivalent negated character class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

ROW_KEY = ["id_hash", "row_hash"]

MAX_BROADCAST_BYTES = 32 << 20

# Estimated size of a few numeric columns plus the overhead of a hash table entry.
_NARROW_ROW_BYTES = 64
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 128

_WRITE_SETTINGS = {
    # Shuffle files are not read again once the table is written, so remove them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def tokenize_words(text: Column | str) -> Column:
    """Split ``text`` into words, lower-casing only A-Z. Null text produces an empty array."""
    text = coalesce(text, lit(""))
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(length(text) == octet_length(text), lower(text)).otherwise(
        ascii_lowered
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns: non-null hashes that distinguish rows with the same id but different content."""
    return [
        xxhash64(id_column).alias("id_hash"),
        xxhash64(id_column, *content_columns).alias("row_hash"),
    ]


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so the executors need no Python workers."""
    rows_literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_reload(df, new_workspace_path(df.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    scratch_dir = new_workspace_path(spark, "corpus-scratch")
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        remove_owned_dir(spark, scratch_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with settings_changed(spark, _WRITE_SETTINGS):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="snappy"
        )
    return spark.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, variable_bytes: Column | int = 0) -> bool:
    """Check whether ``df`` is small enough to broadcast, sizing each row as a fixed base plus ``variable_bytes``."""
    (estimated_bytes,) = df.agg(
        F.sum(lit(_NARROW_ROW_BYTES).cast("long") + variable_bytes)
    ).first()
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Otherwise it is shuffled, so the join must have no hot keys."""
    return broadcast(df) if fits_broadcast(df, variable_bytes) else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    by: str,
    how: str = "inner",
    uses: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size, using salting to handle skew in ``join_keys``.

    Rows with the most frequent keys are salted by hashing the ``by`` column, and their lookup rows are replicated for
    each salt. Any other key accounts for under 1/4096 of the rows. ``uses`` optionally supplies a precomputed ``count``
    of rows per key.
    """
    spark = df.sparkSession
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in join_keys)
    )
    uses = df.groupBy(*join_keys).count() if uses is None else uses
    salt_count = least(
        ceil(col("count") / _ROWS_PER_SALT), lit(4 * get_shuffle_partitions(spark))
    )
    hot_keys = (
        uses.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = dict(hot_keys.select(key_hash, salt_count).collect())
    if not salt_counts:
        return df.join(lookup, join_keys, how)

    salt_counts_df = create_literal_df(
        spark,
        [{"_hot": hot_hash, "_salts": n} for hot_hash, n in salt_counts.items()],
        "_hot long, _salts long",
    )

    def add_salt(side: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(salt_counts_df), key_hash == col("_hot"), "left"
        )
        return with_salt_counts.withColumn(
            "_salt", salt_fn(coalesce("_salts", lit(1)))
        ).drop("_hot", "_salts")

    salted_df = add_salt(df, lambda n: pmod(xxhash64(by), n))
    replicated_lookup = add_salt(lookup, lambda n: explode(sequence(lit(0), n - 1)))
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
