"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starkeep.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Lookup tables marking which bytes can be part of a word, a term and a line.
_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_TERM_BYTE_TABLE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_LINE_BYTE_TABLE = bytes(byte not in b"\r\n" for byte in range(256))

# Whitespace and punctuation in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order, with per-text offsets in `bounds`.

    hashes: a 64-bit hash per word, deterministic across processes.
    heads: each word's first eight bytes.
    lengths: each word's length in bytes.
    """

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def passages(self, size: int, shift: int = 0) -> tuple[Words, np.ndarray]:
        """Return the words regrouped into passages of `size`, and each text's passage bounds.

        A text's first passage is `shift` words shorter. An empty text still has one passage.
        """
        counts = (self.counts + shift) // size + 1
        starts = ragged.concat_ranges(self.bounds[:-1] - shift, counts, step=size)
        bounds = ragged.bounds_from_lengths(counts)
        starts[bounds[:-1]] += shift
        return replace(self, bounds=np.append(starts, self.bounds[-1])), bounds

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles, and per-text bounds.

        A text with fewer than `size` words forms a single shingle; a text with no words has none.
        """
        counts = self.counts
        starts = ragged.bounds_from_lengths(counts + size - 1)
        padded = np.zeros(starts[-1] + size, np.uint64)
        padded[ragged.concat_ranges(starts[:-1], counts)] = self.hashes
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        shingle_counts = np.maximum(counts - size + 1, counts > 0)
        return mix64(
            rolling_hashes[ragged.concat_ranges(starts[:-1], shingle_counts)]
        ), ragged.bounds_from_lengths(shingle_counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters."""
    return _split(pc.ascii_lower(texts), _WORD_BYTE_TABLE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, ignoring case and punctuation."""
    cleaned_texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    return _split(pc.utf8_lower(cleaned_texts), _TERM_BYTE_TABLE)


def split_lines(texts: pa.Array) -> Words:
    """Split texts into non-empty lines, treating each line as one word."""
    return _split(texts, _LINE_BYTE_TABLE)


def encode_utf8(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the texts' bytes, each followed by `ending`, and their bounds. Nulls become empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + len(ending)
    return ending.join([*parts, b""]), ragged.bounds_from_lengths(sizes)


def _split(texts: pa.Array, byte_table: bytes) -> Words:
    data, text_bounds = encode_utf8(texts, ending=b"\n")
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(byte_table), bool), prepend=False)
    )
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts

    # Hash words in 8-byte chunks. Most words fit in the first chunk.
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    heads = uint64_view[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    tail_offsets = ragged.concat_ranges(starts[long_words] + 8, tail_counts, step=8)
    remaining_bytes = np.repeat(ends[long_words], tail_counts) - tail_offsets
    tails = (
        uint64_view[tail_offsets] & PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    tails = mix64(tails - remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_words] = mix64(
        hashes[long_words]
        + ragged.segment_reduce(np.add, tails, ragged.bounds_from_lengths(tail_counts))
    )
    return Words(hashes, heads, lengths, np.searchsorted(starts, text_bounds))
