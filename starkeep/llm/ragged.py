"""Vectorized NumPy operations on ragged arrays, stored as flat values and segment bounds.

Segment `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `lengths[i]` values that begin at `starts[i]` and advance by `step`."""
    offsets = np.repeat(starts - step * (np.cumsum(lengths) - lengths), lengths)
    return offsets + np.arange(0, step * len(offsets), step)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of integer or boolean values."""
    return np.diff(bounds_from_lengths(values)[bounds])


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment with a ufunc such as `np.minimum`. Empty segments yield 0."""
    is_nonempty = np.diff(bounds) > 0
    result = np.zeros(len(is_nonempty), values.dtype)
    result[is_nonempty] = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    return result


def distinct(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts and the new bounds."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, bounds),
    )
