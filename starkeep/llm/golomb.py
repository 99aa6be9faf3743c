"""Golomb-Rice coding (power-of-two divisor) for delta-encoded sorted integers.

The deltas between n random integers below u take about log2(u / n) + 1.5 bits each.
"""

from __future__ import annotations

import struct

import numpy as np

# The value count, followed by the bit width of each remainder.
_HEADER = struct.Struct("<IB")


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode non-negative, non-decreasing integers as all remainders, then all unary quotients."""
    deltas = np.diff(sorted_values, prepend=0)
    bit_width = (int(deltas.sum()) // (3 * len(deltas) or 1)).bit_length()
    remainders = (deltas[:, None] >> np.arange(bit_width)) & 1
    quotients = deltas >> bit_width
    unary = np.zeros(quotients.sum() + len(deltas), np.int64)
    unary[np.cumsum(quotients + 1) - 1] = 1
    return (
        _HEADER.pack(len(deltas), bit_width)
        + np.packbits(np.append(remainders, unary)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` into the original integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
