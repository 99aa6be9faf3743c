"""Cluster a bounded number of sets by exact Jaccard similarity, without materializing pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from starkeep.llm import ragged


def merge_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the minimum label in each set's connected component.

    Sets are connected if they share a label or their Jaccard similarity is at least
    `threshold_pct` percent. Each set is compared with all later sets in one vectorized step,
    stopping early once the remaining sets all have the same label.
    """
    sizes = np.array([len(members) for members in sets])
    _, codes, element_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Elements that occur in only one set cannot contribute to an intersection.
    is_shared = element_counts[codes] > 1
    codes = codes[is_shared]
    bounds = ragged.bounds_from_lengths(is_shared)[ragged.bounds_from_lengths(sizes)]

    labels = labels.copy()
    in_probe = np.zeros(len(element_counts), np.int32)
    for probe, (start, end) in enumerate(pairwise(bounds)):
        if (labels[probe:] == labels[probe]).all():
            break
        in_probe[codes[start:end]] = 1
        overlap = ragged.segment_reduce(
            np.add, in_probe[codes[end:]], bounds[probe + 1 :] - end
        )
        in_probe[codes[start:end]] = 0
        is_similar = 100 * overlap >= threshold_pct * (
            sizes[probe] + sizes[probe + 1 :] - overlap
        )
        labels_to_merge = np.unique(
            np.append(labels[probe + 1 :][is_similar], labels[probe])
        )
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
