"""Metadata columns added to rows before they are written to the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tickmood.functions import times


def with_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set ``processedat``. In a stream it defaults to the batch timestamp, which is preserved on replay."""
    return df.withColumn(
        "processedat",
        current_timestamp() if now is None else times.timestamp_literal(now),
    )


def mark_unscored(posts: DataFrame) -> DataFrame:
    """Set ``prediction`` and ``processedat`` to null for posts stored without a model."""
    return posts.withColumns(
        {
            "prediction": lit(None).cast("boolean"),
            "processedat": times.timestamp_literal(None),
        }
    )


def filter_scored(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null prediction."""
    return posts.filter(col("prediction").isNotNull())
