"""Difference cover suffix sorting for one bucket (Kärkkäinen, "Fast BWT in small space", 2007).

A difference cover modulo v is a set of residues such that, for any two positions, some common offset below v shifts
both into the set. Positions with those residues form a sample that is ranked first. Two suffixes that share their
first v bytes can then be ordered by two sample ranks, regardless of the length of their common prefix. Memory usage
is linear in the bucket size in bytes.
"""

from collections.abc import Callable

import numpy as np

# Minimum-size difference covers, keyed by period.
DIFFERENCE_COVERS = {
    8: (0, 1, 2, 4),
    16: (0, 1, 2, 5, 8),
    32: (0, 1, 2, 3, 7, 11, 19),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}
MIN_DEPTH = 2 * min(DIFFERENCE_COVERS)


def view_uint64_windows(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return the 8-byte window at each position of ``data`` as a uint64. Big-endian values sort lexicographically."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the indices into ``starts`` in sorted order, and a mask of the entries that tie with a neighbour.
    """
    period = max(period for period in DIFFERENCE_COVERS if 2 * period <= depth)
    words = view_uint64_windows(np.concatenate([data, np.zeros(2 * period, np.uint8)]))
    ordering = _PartialOrdering(len(starts))
    for offset in range(0, period, 8):
        ordering.refine(lambda items: words[starts[items] + offset].astype(np.uint64))

    unresolved = np.flatnonzero(ordering.is_tied())
    if len(unresolved):
        sample = _DifferenceCoverSample(words, len(data), period, depth)
    # The offset depends on both suffixes, so there is no sort key. Run a three-way quicksort on all tie groups at once.
    while len(unresolved):
        bounds = np.append(
            np.flatnonzero(ordering.opens_tie[unresolved]), len(unresolved)
        )
        positions = starts[ordering.items[unresolved]]
        comparisons = sample.compare(
            positions,
            np.repeat(positions[(bounds[:-1] + bounds[1:]) // 2], np.diff(bounds)),
        )
        unequal = unresolved[ordering.split(unresolved, comparisons) != 0]
        unresolved = unequal[ordering.is_tied()[unequal]]
    return ordering.items, ordering.is_tied()


class _PartialOrdering:
    """A permutation of ``items`` that is sorted except within tie groups. ``opens_tie`` marks each group's start."""

    def __init__(self, size: int):
        self.items = np.arange(size)
        self.opens_tie = np.zeros(size, bool)
        self.opens_tie[:1] = True

    def is_tied(self) -> np.ndarray:
        return ~(self.opens_tie & np.append(self.opens_tie[1:], True))

    def ranks(self) -> np.ndarray:
        ranks = np.empty(len(self.items), np.int32)
        ranks[self.items] = np.cumsum(self.opens_tie, dtype=np.int32)
        return ranks

    def refine(self, key: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort the items within each tie group by ``key``."""
        tied_indices = np.flatnonzero(self.is_tied())
        if len(tied_indices):
            self.split(tied_indices, key(self.items[tied_indices]))

    def split(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sort the complete tie groups at ``indices`` by ``values``, and return ``values`` reordered in place."""
        is_group_start = self.opens_tie[indices]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][(values[1:] != values[:-1]) & ~is_group_start[1:]]] = (
            True
        )
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_value = to_sort[np.argsort(values[to_sort])]
        order = by_value[
            np.sort(group_ids[by_value] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.items[indices[to_sort]] = self.items[indices[order]]
        values[to_sort] = values[order]
        self.opens_tie[indices[1:]] = is_group_start[1:] | (values[1:] != values[:-1])
        return values


class _DifferenceCoverSample:
    """Ranks of the sampled suffixes, compared on as many whole periods as fit within ``depth`` after any offset."""

    def __init__(self, words: np.ndarray, size: int, period: int, depth: int):
        cover = np.array(DIFFERENCE_COVERS[period])
        self._words = words
        self._period = period
        self._depth = depth
        self._members = len(cover)
        self._member_at = np.zeros(period, np.int64)
        self._member_at[cover] = np.arange(len(cover))
        self._meeting = np.zeros(period, np.int64)
        self._meeting[(cover - cover[:, None]) % period] = cover[:, None]

        positions = (np.arange(0, size, period)[:, None] + cover).ravel()
        ordering = _PartialOrdering(len(positions))
        for offset in range(0, period, 8):
            ordering.refine(
                lambda items: words[positions[items] + offset].astype(np.uint64)
            )
        # Prefix doubling works here because a sampled position shifted by whole periods is also in the sample.
        ranked_periods = 1
        num_periods = depth // period - 1
        while ranked_periods < num_periods:
            step = min(ranked_periods, num_periods - ranked_periods)
            ranks = ordering.ranks()
            ordering.refine(
                lambda items: ranks.take(items + step * len(cover), mode="clip")
            )
            ranked_periods += step
        self._ranks = ordering.ranks()
        self._ranked_bytes = num_periods * period

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``period`` bytes, returning -1, 0 or 1 for each pair."""
        period_mask = self._period - 1
        shift = (self._meeting[(right - left) & period_mask] - left) & period_mask
        comparisons = np.sign(
            self._rank(left + shift) - self._rank(right + shift)
        ).astype(np.int8)
        tied_pairs = np.flatnonzero((comparisons == 0) & (left != right))
        for offset in [*range(self._ranked_bytes, self._depth - 8, 8), self._depth - 8]:
            left_words = self._words[left[tied_pairs] + offset]
            right_words = self._words[right[tied_pairs] + offset]
            differs = left_words != right_words
            comparisons[tied_pairs[differs]] = np.where(
                left_words[differs] < right_words[differs], -1, 1
            )
            tied_pairs = tied_pairs[~differs]
        return comparisons

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // self._period * self._members
            + self._member_at[positions & (self._period - 1)]
        ]
