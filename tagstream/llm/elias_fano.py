"""Elias-Fano encoding of non-decreasing sequences, with vectorized search (Vigna, 2013).

The low bits of each value are bit-packed. The high bits are unary-coded: each possible high part
is a bucket, written as a zero followed by a one for every value in it. Searches run on the encoded
data, so a sequence can be queried directly from a memory-mapped file.
"""

from typing import NamedTuple

import numpy as np

# Lookup table: entry 8 * byte + n is the position of the byte's nth set bit (zero-based).
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


def _select(
    words: np.ndarray, rank_index: np.ndarray, ranks: np.ndarray, zeros: bool
) -> np.ndarray:
    """Locate the ones (or zeros) at ``ranks``; ``rank_index`` counts them before each word."""
    word = np.searchsorted(rank_index, ranks.astype(rank_index.dtype), "right") - 1
    bits = ~words.take(word) if zeros else words.take(word)
    rank = (ranks - rank_index.take(word)).astype(np.uint8)
    offset = np.zeros(len(ranks), np.uint8)
    for half_dtype in (np.uint32, np.uint16, np.uint8):
        low_popcount = np.bitwise_count(bits.astype(half_dtype))
        shift = (rank >= low_popcount) * np.uint8(np.iinfo(half_dtype).bits)
        rank -= low_popcount * (shift > 0)
        bits = (bits >> shift).astype(half_dtype)
        offset = offset + shift
    return (word << 6) + (
        offset + _SELECT_IN_BYTE.take(bits.astype(np.uint16) * 8 + rank)
    )


def _select_two(
    words: np.ndarray, rank_index: np.ndarray, ranks: np.ndarray, zeros: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``_select`` for ``ranks`` and ``ranks + 1``, which usually fall in the same word."""
    positions = _select(words, rank_index, ranks, zeros)
    bits = ~words.take(positions >> 6) if zeros else words.take(positions >> 6)
    remaining_bits = bits >> (positions & 63).view(np.uint64) >> 1
    next_positions = positions + np.bitwise_count(remaining_bits ^ (remaining_bits - 1))
    in_later_word = np.flatnonzero(remaining_bits == 0)
    next_positions[in_later_word] = _select(
        words, rank_index, ranks[in_later_word] + 1, zeros
    )
    return positions, next_positions


class EliasFano(NamedTuple):
    """An encoded sequence. ``header`` holds the value count, low-bit width and max high part."""

    header: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        count = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
        # One trailing zero terminates the last bucket; another is a sentinel for larger high parts.
        bits = np.zeros(((count + (max_value >> width) + 3) // 64 + 1) * 64, bool)
        bits[(values >> width) + np.arange(1, count + 1)] = True
        upper = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.cumulative_sum(np.bitwise_count(upper), include_initial=True)[:-1]
        zeros = 64 * np.arange(len(upper), dtype=np.uint64) - ones

        as_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(count, 8)
        low_bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        packed = np.packbits(low_bits, bitorder="little")
        lower = np.pad(packed, (0, 16 + -len(packed) % 8)).view("<u8")
        header = np.array([count, width, max_value >> width])
        return cls(
            header, lower, upper, ones.astype(np.uint32), zeros.astype(np.uint32)
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.header[1])
        bit_offset = indices * width
        word = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        # NumPy returns 0 for a shift by 64, so word-aligned values need no special case.
        combined = self.lower.take(word) >> shift | self.lower[1:].take(word) << (
            64 - shift
        )
        return combined.view(np.int64) & ((1 << width) - 1)

    def _value(self, indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (positions - indices - 1) << int(self.header[1]) | self._low(indices)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``."""
        return self._value(
            indices, _select(self.upper, self.ones_before, indices, False)
        )

    def pairs_at(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indices`` and ``indices + 1``."""
        positions, next_positions = _select_two(
            self.upper, self.ones_before, indices, False
        )
        return self._value(indices, positions), self._value(indices + 1, next_positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        _, width, max_high = self.header.tolist()
        high = np.minimum(targets >> width, max_high + 1)
        low = targets & ((1 << width) - 1)
        bucket_start, bucket_end = _select_two(
            self.upper, self.zeros_before, high, True
        )
        first = bucket_start - high
        end = bucket_end - high - 1

        # Binary search on the low bits in buckets that hold more than one value.
        active = np.flatnonzero(end - first > 1)
        start = first[active]
        size = (end - first)[active]
        target_low = low[active]
        while len(active):
            for _ in range(2):
                half = size >> 1
                start += half * (self._low(start + half - (half > 0)) < target_low)
                size -= half
            first[active] = start
            pending = np.flatnonzero(size > 1)
            active = active[pending]
            start = start[pending]
            size = size[pending]
            target_low = target_low[pending]
        candidate_low = self._low(first)
        in_bucket = first < end
        return first + (in_bucket & (candidate_low < low)), in_bucket & (
            candidate_low == low
        )
