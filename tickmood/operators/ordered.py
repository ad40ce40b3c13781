"""Distributed running and moving aggregates over globally ordered data.

A window with no partition key, or with a heavily skewed one, is bottlenecked on a single task. Instead, this module
range-partitions the rows into evenly sized *slices* and passes only a little data across partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    try_divide,
)

from tickmood.functions.times import floor_divide
from tickmood.session import materialize, get_shuffle_partitions

Aggregate = tuple[Callable[[Column], Column], Column]

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
# Keeps a block and its overlap under the 4,096 rows that a window buffers before switching to a spillable sorter.
_BLOCK_ROWS = 4_000


class OrderedSeries:
    """A DataFrame range-partitioned and sorted by the ``order`` columns, which should uniquely identify a row.

    Range boundaries come from sampling, so the partitions are materialized to keep them the same in every pass.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]):
        self._columns = df.columns
        self._most_slices = get_shuffle_partitions(df.sparkSession)
        self._sliced = materialize(
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .select(
                "*",
                spark_partition_id().alias("_slice"),
                monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The materialized input rows, available without recomputation."""
        return self._sliced.select(*self._columns)

    def running(
        self, aggregates: Mapping[str, Aggregate], include_current: bool = True
    ) -> DataFrame:
        """Add a cumulative column for each aggregate, from the first row up to the current one.

        An aggregate is a (function, argument) pair. The function must be able to merge its own partial results, as
        ``sum`` and ``max`` can: each partition starts with a seed row that aggregates all preceding partitions.
        """
        inputs = self._sliced.withColumns(
            {name: argument for name, (_, argument) in aggregates.items()}
        )
        agg_exprs = {
            name: function(col(name)) for name, (function, _) in aggregates.items()
        }
        partition_aggs = inputs.groupBy("_slice").agg(
            *(column.alias(name) for name, column in agg_exprs.items())
        )
        # This window has one summary row per partition, so its size is bounded by the shuffle partition count.
        preceding_window = Window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs = {
            name: column.over(preceding_window) for name, column in agg_exprs.items()
        }
        seeds = partition_aggs.withColumns(
            {**prefix_aggs, "_earlier": count("*").over(preceding_window)}
        )
        seeds = seeds.filter(col("_earlier") > 0).drop("_earlier")

        frame = Window.partitionBy("_slice").orderBy(asc_nulls_first("_row"))
        frame = frame.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        return (
            inputs.unionByName(seeds, allowMissingColumns=True)
            .repartitionById(self._most_slices, "_slice")
            .withColumns(
                {name: column.over(frame) for name, column in agg_exprs.items()}
            )
            .filter(col("_row").isNotNull())
            .drop("_slice", "_row")
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a zero-based global row number as ``output_col``."""
        sizes = dict(self._sliced.groupBy("_slice").count().collect())
        offsets = accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
        partition_offset = expr(f"array({', '.join(map(str, offsets))})[_slice]")
        return self._sliced.select(
            *self._columns, (partition_offset + col("_row")).alias(output_col)
        )

    def moving_mean(
        self, output_col: str, value_col: str, frame_rows: int, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add the mean of the integer column ``value_col`` over the last ``frame_rows`` rows, sorted in series order.

        Nulls count towards the frame size but are excluded from the mean. Frames are partitioned by ``by``, which
        must be a prefix of the sort columns. The series is split into equally sized blocks, and each block
        overlaps the last rows of the previous one.
        """
        block_rows = max(_BLOCK_ROWS, 10 * frame_rows)
        position = col("_position")
        primary_block = floor_divide(position, block_rows)
        target_blocks = sequence(
            primary_block, floor_divide(position + (frame_rows - 1), block_rows)
        )

        # Spark recomputes a sliding frame for every row. Subtracting two exact running totals avoids that cost.
        block_window = Window.partitionBy("_block", *by).orderBy(position)
        running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
        decimal_value = coalesce(value_col, lit(0)).cast("decimal(20,0)")
        totals = {
            "_sum": F.sum(decimal_value).over(running_window),
            "_count": count(value_col).over(running_window),
        }
        frame_sum, frame_count = (
            col(total) - lag(total, frame_rows, 0).over(block_window)
            for total in totals
        )
        return (
            self.numbered("_position")
            .withColumn("_block", explode(target_blocks))
            .repartitionByRange("_block")
            .withColumns(totals)
            .withColumn(output_col, try_divide(frame_sum.cast("double"), frame_count))
            .filter(col("_block") == primary_block)
            # The window partitioning and sort already satisfy this ordering, so it adds no shuffle.
            .orderBy("_block", *by, "_position")
            .select(*self._columns, output_col)
        )
