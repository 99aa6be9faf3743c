"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017) and LSH banding.

As with MinHash, two sets' sketches match in a coordinate with probability equal to their Jaccard
similarity, and the number of matches satisfies Chernoff bounds. However, a sketch of t coordinates
takes O(n + t log t) hashes for n elements instead of n * t.
"""

from __future__ import annotations

import numpy as np

from starkeep.llm import ragged
from starkeep.llm.words import GOLDEN_GAMMA, mix64

# Each coordinate packs the index of the pass that filled it, followed by this many hash bits.
_VALUE_BITS = 44
_EMPTY_BIN = np.iinfo(np.uint64).max


def similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Return one sketch row of `size` coordinates for each set of hashes.

    Each pass hashes every element to a bin and a value. A bin keeps the minimum value from the
    earliest pass that hit it. After `size` passes, pass `size + i` maps all elements to bin i,
    so every bin of a non-empty set is filled. A set is skipped once all its bins are filled.
    """
    sketches = np.full((len(bounds) - 1, size), _EMPTY_BIN, np.uint64)
    counts = np.diff(bounds)
    pending_sets = np.flatnonzero(counts)
    passes_done = 0
    while len(pending_sets):
        # Later passes never overwrite a filled bin, so passes can be batched for small sets.
        passes = np.arange(
            passes_done,
            min(passes_done + 1 + passes_done // 2, 2 * size),
            dtype=np.uint64,
        )[:, None]
        members = elements[
            ragged.concat_ranges(bounds[pending_sets], counts[pending_sets])
        ]
        hashes = mix64(members + (passes + 1) * GOLDEN_GAMMA)
        random_bins = (hashes >> _VALUE_BITS) * size >> (64 - _VALUE_BITS)
        bins = np.where(passes < size, random_bins, passes % size).view(np.int64)
        flat_indices = bins + np.repeat(pending_sets * size, counts[pending_sets])
        values = passes << _VALUE_BITS | hashes & ((1 << _VALUE_BITS) - 1)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        pending_sets = pending_sets[sketches[pending_sets].max(axis=1) == _EMPTY_BIN]
        passes_done += len(passes)
    return sketches


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of `rows_per_band` coordinates, salted so keys match only within a band."""
    num_sets, size = sketches.shape
    salted = mix64(sketches + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        salted.reshape(num_sets, size // rows_per_band, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
