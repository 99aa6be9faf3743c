"""Sliding-window SimHash, and an index for finding all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from starkeep.llm import ragged

_WORDS_PER_BATCH = 1 << 12
_PROBES_PER_BATCH = 1 << 14

# (bit offset, width) of each block of a fingerprint.
_BIT_BLOCKS = ((0, 22), (22, 21), (43, 21))


def window_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit SimHash per window by a weighted bitwise majority vote of its word hashes.

    Votes use prefix sums, so the cost per window is independent of its size. A window's weights
    must sum to less than 65,536, because four 16-bit counters are packed into each 64-bit sum.
    """
    fingerprints = np.zeros(len(starts), np.uint64)
    batch_ids = starts // _WORDS_PER_BATCH
    order = np.argsort(batch_ids, kind="stable")
    for windows in np.split(
        order, np.flatnonzero(np.diff(batch_ids[order], prepend=-1))
    )[1:]:
        batch_start = starts[windows].min()
        batch_end = ends[windows].max()
        start = starts[windows] - batch_start
        end = ends[windows] - batch_start
        votes = np.zeros((batch_end - batch_start + 1, 64), np.uint16)
        bits = np.unpackbits(hashes[batch_start:batch_end].view(np.uint8)).reshape(
            -1, 64
        )
        np.multiply(bits, weights[batch_start:batch_end, None], out=votes[1:])
        vote_sums = np.cumsum(votes.view(np.uint64), axis=0)
        weight_sums = ragged.bounds_from_lengths(weights[batch_start:batch_end])
        window_votes = (
            vote_sums.take(end, axis=0) - vote_sums.take(start, axis=0)
        ).view(np.uint16)
        thresholds = ((weight_sums[end] - weight_sums[start]) // 2).astype(np.uint16)
        fingerprints[windows] = np.packbits(window_votes > thresholds[:, None]).view(
            np.uint64
        )
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints within Hamming distance r differ by at most r // 3 bits in one of three blocks.
    Each block's table indexes a fingerprint under every value within r // 3 bits of that block,
    so three lookups find all matches within the radius.
    """

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self._prints, self._radius = prints, radius
        self._tables = []
        for shift, width in _BIT_BLOCKS:
            masks = _bit_flip_masks(width, radius // len(_BIT_BLOCKS))
            keys = (_block(prints, shift, width)[:, None] ^ masks).ravel()
            bounds = ragged.bounds_from_lengths(
                np.bincount(keys, minlength=1 << width)
            ).astype(np.int32)
            self._tables.append(
                (bounds, (np.argsort(keys) // len(masks)).astype(np.int32))
            )

    def search(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe and fingerprint indices of matches within the radius. Pairs may repeat."""
        for offset in range(0, len(probes), _PROBES_PER_BATCH):
            batch = probes[offset : offset + _PROBES_PER_BATCH]
            for block, (bounds, entries) in zip(_BIT_BLOCKS, self._tables, strict=True):
                keys = _block(batch, *block)
                starts = bounds[keys]
                sizes = bounds[keys + 1] - starts
                probe_idx = np.repeat(np.arange(len(batch)), sizes)
                candidate_idx = entries[ragged.concat_ranges(starts, sizes)]
                is_match = (
                    np.bitwise_count(batch[probe_idx] ^ self._prints[candidate_idx])
                    <= self._radius
                )
                yield offset + probe_idx[is_match], candidate_idx[is_match]


def _block(prints: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (prints >> shift & ((1 << width) - 1)).view(np.int64)


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    bits = [1 << position for position in range(width)]
    return np.array(
        [
            sum(subset)
            for count in range(max_flips + 1)
            for subset in combinations(bits, count)
        ]
    )
