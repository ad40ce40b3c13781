"""Track a topic's read progress as a watermark over message append times."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tickmood.functions import times

# How long a partition can be idle before it stops holding back the watermark.
IDLE_TIMEOUT = timedelta(minutes=5)


class Reading(NamedTuple):
    """A partition's ``latest`` record timestamp in a batch and the batch's processing time, in epoch microseconds."""

    partition: int
    latest: int
    heard_at: int


def collect_partition_progress(batch_df: DataFrame) -> list[Reading]:
    """Collect a batch's progress per ``partition``, ignoring invalid timestamps later than its processing time."""
    valid_df = batch_df.filter(col("appendedat") <= col("processedat"))
    progress_df = valid_df.groupBy("partition").agg(
        *(unix_micros(F.max(name)) for name in ("appendedat", "processedat"))
    )
    return [Reading(*row) for row in progress_df.collect()]


@dataclass(frozen=True)
class TopicClock:
    """The watermark across all active partitions in epoch ``micros``, and each partition's latest progress."""

    micros: int = 0
    active: Sequence[Sequence[int]] = field(default_factory=list)

    def advanced(
        self, batch_progress: Sequence[Reading], idle_timeout: timedelta
    ) -> "TopicClock":
        """Return the clock after a batch. The watermark follows the slowest active partition and never decreases."""
        if not batch_progress:
            return self
        by_partition = {
            progress.partition: progress
            for progress in [*map(Reading._make, self.active), *batch_progress]
        }
        idle_cutoff = max(
            progress.heard_at for progress in batch_progress
        ) - times.micros(idle_timeout)
        active = [
            progress
            for progress in by_partition.values()
            if progress.heard_at >= idle_cutoff
        ]
        return TopicClock(
            max(self.micros, min(progress.latest for progress in active)), active
        )
