"""Detect documents that contain exact or near-duplicate matches of benchmark items.

Each text is split into sliding windows of roughly an item's length, and each window is
fingerprinted with a word-level SimHash. An index finds all benchmark windows within a Hamming
radius of that fingerprint. The text span aligned with each candidate item is then verified against
the whole item using the weighted Jaccard similarity of their shingles. Case, punctuation and
whitespace are ignored, and long words have more weight than short ones.

Exact matches are always detected. A near-duplicate is detected if one of its windows stays within
the radius, so recall drops as more words are changed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starkeep.llm import ragged
from starkeep.llm.id_filter import exclude_ids
from starkeep.llm.simhash import HammingIndex, window_simhashes
from starkeep.llm.tasks import select_id_and_text, map_slices, sanitised_text
from starkeep.llm.words import Words, split_terms

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)

# Items share a fixed set of window sizes: 4, 6, 8, 12, 16, 24 ... words. The stride is size / 6.
_WINDOW_SIZES = np.array(
    [size << exponent for exponent in range(10) for size in (4, 6)]
)
_WINDOW_STRIDES = np.maximum(_WINDOW_SIZES // 6, 1)

# Windows below this size often match by chance, so they are used only for short items.
_MIN_DISTINCTIVE_SIZE = 12

# A word's weight is its byte length, capped at this value. Common words tend to be short.
_MAX_WORD_WEIGHT = 8


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching documents against benchmark items.

    radius: maximum Hamming distance between the 64-bit fingerprints of candidates. At 5 or less
        the index is a tenth of the size, so `block_bytes` can be ten times larger.
    threshold: minimum shingle similarity between an item and a text span.
    min_item_words: shorter items are skipped, as common phrases don't indicate contamination.
    block_bytes: approximate size of each benchmark block that is broadcast and indexed. The
        corpus is scanned once per block.
    """

    radius: int = 8
    shingle_words: int = 3
    threshold: float = 0.5
    min_item_words: int = 6
    block_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if self.min_item_words < max(_WINDOW_SIZES[0], self.shingle_words):
            raise ValueError(
                f"Items need {_WINDOW_SIZES[0]} words or more, and at least one shingle"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.radius < 0 or min(self.shingle_words, self.block_bytes) < 1:
            raise ValueError(
                "radius must be at least 0, shingle_words and block_bytes at least 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, and the `first_word`, `n_words` and `similarity` of the most
    similar span (the earliest on a tie). Null and empty texts never match. Duplicate documents are
    reported once per row, duplicate items are deduplicated, and null ids are preserved.
    Other columns are ignored. Document text is not shuffled.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitised_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    indexes = (
        _BenchmarkIndex(items.where(block_id == n).toArrow(), config)
        for n in range(num_blocks)
    )
    texts = select_id_and_text(docs)
    schema = from_arrow_schema(_LEAK_SCHEMA)
    return reduce(
        DataFrame.union, (map_slices(texts, index.leaks, schema) for index in indexes)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop documents that match a benchmark item, and all rows sharing their id (null-safe)."""
    return exclude_ids(docs, find_contamination(docs, benchmark, config))


class _BenchmarkIndex:
    """Tokenised text and window fingerprints for one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchingConfig) -> None:
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._words = words = split_terms(items["text"].combine_chunks())

        # Use the largest window that fits the item at every stride offset. All offsets are indexed
        # at both ends of the item, so an exact match always shares a window with the index.
        item_idx = np.flatnonzero(words.counts >= config.min_item_words)
        size_idx = (
            np.searchsorted(
                _WINDOW_SIZES + _WINDOW_STRIDES - 1,
                words.counts[item_idx],
                side="right",
            )
            - 1
        )
        # Also index the next smaller size, whose windows are more likely to avoid edited words.
        has_smaller = _WINDOW_SIZES[size_idx] > _MIN_DISTINCTIVE_SIZE
        item_idx = np.append(item_idx, item_idx[has_smaller])
        size_idx = np.append(size_idx, size_idx[has_smaller] - 1)
        sizes = _WINDOW_SIZES[size_idx]
        strides = _WINDOW_STRIDES[size_idx]
        head_starts = ragged.concat_ranges(words.bounds[item_idx], strides)
        tail_starts = ragged.concat_ranges(
            words.bounds[item_idx + 1] - sizes - strides + 1, strides
        )
        self._rungs = np.unique(size_idx)
        self._items = np.tile(np.repeat(item_idx, strides), 2)
        self._starts = np.append(head_starts, tail_starts)
        ends = self._starts + np.tile(np.repeat(sizes, strides), 2)
        self._prints = window_simhashes(
            words.hashes, _weights(words.lengths), self._starts, ends
        )

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified benchmark matches for each batch of `doc_id` and `text`."""
        if not len(self._prints):
            return
        hamming_index = HammingIndex(self._prints, self._matching.radius)
        for batch in batches:
            words = split_terms(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            matches = []
            for (doc_idx, item_idx), spans in self._candidates(
                words, hamming_index
            ).items():
                similarity, start, end = self._most_similar(
                    item_idx, words, sorted(spans)
                )
                if similarity >= self._matching.threshold:
                    offset_and_length = start - words.bounds[doc_idx], end - start
                    record = (
                        doc_ids[doc_idx],
                        self._ids[item_idx],
                        *offset_and_length,
                        similarity,
                    )
                    matches.append(dict(zip(_LEAK_SCHEMA.names, record, strict=True)))
            yield pa.RecordBatch.from_pylist(matches, _LEAK_SCHEMA)

    def _candidates(
        self, words: Words, hamming_index: HammingIndex
    ) -> dict[tuple, set[tuple]]:
        """Map (document index, item index) to the (start, end) spans aligned with that item."""
        starts, ends = np.hstack(
            [_get_window_bounds(words, size_idx) for size_idx in self._rungs]
        )
        fingerprints = window_simhashes(
            words.hashes, _weights(words.lengths), starts, ends
        )
        candidates = defaultdict(set)
        for window_idx, entry_idx in hamming_index.search(fingerprints):
            doc_idx = (
                np.searchsorted(words.bounds, starts[window_idx], side="right") - 1
            )
            item_idx = self._items[entry_idx]
            shift = starts[window_idx] - self._starts[entry_idx]
            start = np.maximum(
                self._words.bounds[item_idx] + shift, words.bounds[doc_idx]
            )
            end = np.minimum(
                self._words.bounds[item_idx + 1] + shift, words.bounds[doc_idx + 1]
            )
            for row in np.column_stack([doc_idx, item_idx, start, end]).tolist():
                candidates[row[0], row[1]].add((row[2], row[3]))
        return candidates

    def _most_similar(self, item_idx: int, words: Words, spans: list[tuple]) -> tuple:
        """Return (similarity, start, end) of the best match. `spans` must be sorted ascending.

        Adjacent spans share most of their shingles, so the weights are updated incrementally.
        """
        shingle_size = self._matching.shingle_words
        item_start, item_end = self._words.bounds[item_idx : item_idx + 2]
        item_weights, span_weights = Counter(), Counter()
        for shingle, weight in _iter_shingles(
            self._words, shingle_size, item_start, item_end - shingle_size + 1
        ):
            item_weights[shingle] += weight

        best = (-1.0, 0, 0)
        intersection = 0
        union = item_weights.total()
        prev_start = prev_stop = 0
        for start, end in spans:
            stop = max(start, end - shingle_size + 1)
            removed = _iter_shingles(
                words, shingle_size, prev_start, min(start, prev_stop)
            )
            added = _iter_shingles(words, shingle_size, max(start, prev_stop), stop)
            for shingle, delta in chain(((s, -weight) for s, weight in removed), added):
                prev_overlap = min(span_weights[shingle], item_weights[shingle])
                span_weights[shingle] += delta
                overlap_delta = (
                    min(span_weights[shingle], item_weights[shingle]) - prev_overlap
                )
                intersection = intersection + overlap_delta
                union = union + delta - overlap_delta
            prev_start, prev_stop = start, stop
            if intersection / union > best[0]:
                best = intersection / union, start, end
        return best


def _iter_shingles(
    words: Words, size: int, start: int, stop: int
) -> Iterator[tuple[tuple, int]]:
    """Yield each shingle that begins in [start, stop), with the sum of its word weights."""
    hashes = words.hashes[start : stop + size - 1].tolist()
    weights = _weights(words.lengths[start : stop + size - 1]).tolist()
    for i in range(stop - start):
        yield tuple(hashes[i : i + size]), sum(weights[i : i + size])


def _get_window_bounds(words: Words, size_idx: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of all windows of one size. A shorter text gets one window."""
    size = _WINDOW_SIZES[size_idx]
    stride = _WINDOW_STRIDES[size_idx]
    window_counts = np.maximum((words.counts - size) // stride + 1, words.counts > 0)
    starts = ragged.concat_ranges(words.bounds[:-1], window_counts, stride)
    return starts, starts + np.repeat(np.minimum(words.counts, size), window_counts)


def _weights(word_lengths: np.ndarray) -> np.ndarray:
    return np.minimum(word_lengths, _MAX_WORD_WEIGHT).astype(np.uint8)
