"""Helpers for converting between Arrow batches and NumPy arrays within a task."""

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 4 MB, unless the session already configures it.

    The JVM and reused Python workers retain the buffers of their largest batch. The setting is not restored afterwards
    because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4MB")


def releasing_memory(
    process: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``process`` to release unused memory to the OS when it finishes, since workers are reused across jobs."""

    @functools.wraps(process)
    def process_and_release(batches):
        yield from process(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            malloc_trim(0)

    return process_and_release


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch on row boundaries into slices that exceed ``target_bytes`` by less than one row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = find_run_boundaries(
        (np.cumsum(sizes) - sizes) // target_bytes
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment ``lengths`` to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent ``offsets`` into ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
