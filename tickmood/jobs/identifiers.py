"""ID assignment for rows inserted by batch jobs. IDs are deterministic, so a retry produces the same values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

_MAX_ID = 2**63 - 1


def assign_unused_ids(
    df: DataFrame,
    sequence_col: Column,
    existing_df: DataFrame,
    below_zero: bool = False,
) -> DataFrame:
    """Set ``id`` by shifting the unique integers in ``sequence_col`` into a range not used by ``existing_df``.

    By default, prefer the range above the existing IDs. With ``below_zero``, prefer the range below both zero and the
    existing IDs, which also avoids collisions with the topic offsets that streaming ingestion will later use as IDs.
    """

    def get_bounds(source_df: DataFrame, col: Column, source_index: int) -> DataFrame:
        return source_df.agg(
            lit(source_index),
            coalesce(F.min(col), lit(0)),
            coalesce(F.max(col), lit(0)),
        )

    bounds_df = get_bounds(df, sequence_col, 0).union(
        get_bounds(existing_df, F.col("id"), 1)
    )
    (_, min_seq, max_seq), (_, min_id, max_id) = sorted(bounds_df.collect())
    candidate_starts = [max_id + 1, min(min_id, 0) - 1 - (max_seq - min_seq)]
    for start in reversed(candidate_starts) if below_zero else candidate_starts:
        if -_MAX_ID <= start <= _MAX_ID - (max_seq - min_seq):
            return df.withColumn("id", sequence_col - min_seq + lit(start).cast("long"))
    raise OverflowError("the stored ids leave no room for new ones at either end")
