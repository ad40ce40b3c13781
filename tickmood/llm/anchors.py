"""Anchors (minimizers): bucket keys that are shared by identical text windows and usually by adjacent ones.

A window's anchor is the minimum hash of its n-grams. Adjacent windows whose anchor comes from the same n-gram form a
run, which lets a single row represent many suffixes.
"""

from collections.abc import Callable

import numpy as np

from tickmood.llm.batches import find_run_boundaries
from tickmood.llm.suffix_sort import view_uint64_windows

# Small enough for a batch of windows to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, window count and anchor. ``offsets`` delimit the texts in ``data``."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + window).bit_length()) - 1)
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
        hashes = _mix_hashes(
            _widen_windows(
                view_uint64_windows(batch, "<")[:-7],
                8,
                gram,
                lambda left, right: _mix_hashes(left) + right,
            )
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _widen_windows(packed_keys, 1, window - gram + 1, np.minimum)
        run_starts = find_run_boundaries(min_keys)[:-1]
        starts.append(batch_start + run_starts)
        anchors.append(hashes[min_keys[run_starts] & position_mask])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)

    # Runs may still span multiple texts. Split them at text boundaries and drop windows that cross a boundary.
    splits = np.union1d(starts, offsets[:-1][np.diff(offsets) >= window])
    text_indices = np.searchsorted(offsets, splits, "right") - 1
    counts = (
        np.minimum(
            np.append(splits[1:], len(data)), offsets[text_indices + 1] - window + 1
        )
        - splits
    )
    text_indices = text_indices[counts > 0]
    splits = splits[counts > 0]
    counts = counts[counts > 0]
    return (
        text_indices,
        splits - offsets[text_indices],
        counts,
        anchors[np.searchsorted(starts, splits, "right") - 1],
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed
