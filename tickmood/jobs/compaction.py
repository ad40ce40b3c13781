"""Compaction of the small files written by micro-batches, to keep table reads efficient."""

import math
from datetime import datetime
from functools import partial
from itertools import compress

from tickmood.functions import times
from tickmood.session import run_concurrently
from tickmood.sources import files
from tickmood.sources.tables import (
    ParquetTable,
    PartitionReplacement,
    is_swapped_in,
    commit_replacements,
)

TARGET_FILE_BYTES = 256 << 20


def compact(
    table: ParquetTable, now: datetime, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact files under half of ``target_bytes`` in partitions before the UTC date of ``now``; return the days changed.

    Each partition is committed atomically, and only the files listed at the start are replaced. A failure therefore
    cannot lose or duplicate rows, and concurrent appends are safe. A compacted partition is skipped until it receives
    another small file.
    """
    past_days = [day for day in table.days() if day < times.utc(now).date().isoformat()]
    compacted_flags = run_concurrently(
        table.spark,
        (partial(_compact_day, table, day, target_bytes) for day in past_days),
    )
    return list(compress(past_days, compacted_flags))


def _compact_day(table: ParquetTable, day: str, target_bytes: int) -> bool:
    file_names = table.data_files(day)
    file_sizes = dict(
        zip(
            file_names,
            files.get_file_sizes(table.spark, table.day_folder(day), file_names),
        )
    )
    small_files = [name for name in file_names if file_sizes[name] < target_bytes / 2]
    if len(small_files) < 2 or all(map(is_swapped_in, small_files)):
        return False
    num_partitions = math.ceil(sum(map(file_sizes.get, small_files)) / target_bytes)
    key_cols = table.spec.key
    compacted_df = (
        table.read_files(day, small_files)
        .repartitionByRange(num_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    commit_replacements(PartitionReplacement(table, day, small_files, compacted_df))
    return True
