"""Longest common subsequence (LCS) of two hash sequences, computed in linear space."""

import numpy as np


def lcs_mask(sequence: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a boolean mask over ``sequence`` that selects one longest common subsequence with ``other``."""
    mask = np.zeros(len(sequence), bool)
    common = set(sequence.tolist()).intersection(other.tolist())
    indices = np.array(
        [index for index, value in enumerate(sequence.tolist()) if value in common],
        np.intp,
    )
    stack = [
        (
            indices,
            np.array(
                [value for value in other.tolist() if value in common], other.dtype
            ),
        )
    ]
    # Hirschberg's algorithm: halve one sequence and split the other where the sum of the two LCS lengths is largest.
    while stack:
        indices, right = stack.pop()
        left = sequence[indices]
        if np.array_equal(left, right) or (len(left) == 1 and left[0] in right):
            mask[indices] = True
        elif len(left) > 1 and len(right):
            mid = len(left) // 2
            split = np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
            stack += [(indices[:mid], right[:split]), (indices[mid:], right[split:])]
    return mask


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
