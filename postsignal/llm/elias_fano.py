"""Elias-Fano encoding of a sorted sequence, with random access and successor search on the encoded data.

Each value is split into high and low bits. The low parts are bit-packed. The high parts are unary-encoded, with a set
bit per value and a zero bit before each possible high part, which takes two or three bits per value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EVERY_BYTE = np.uint64(0x0101010101010101)
HIGH_BITS = np.uint64(0x8080808080808080)

# Lookup table of set-bit positions for each byte value, least significant first.
SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).astype(np.uint8)


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given rank in each word (Vigna, 2008)."""
    ranks = ranks.astype(np.uint64)
    prefix_popcounts = np.bitwise_count(words.view(np.uint8)).view("<u8") * EVERY_BYTE
    shift = (
        np.bitwise_count(
            ((ranks * EVERY_BYTE | HIGH_BITS) - prefix_popcounts) & HIGH_BITS
        )
        * 8
    )
    rank_in_byte = ranks - (prefix_popcounts << 8 >> shift & 255)
    return shift + SET_BIT_POSITIONS.take(
        (8 * (words >> shift & 255) + rank_in_byte).view(np.int64)
    )


class EliasFano(NamedTuple):
    """Encoded sequence whose arrays can be memory-mapped. ``header`` holds the low-bit count and the last value."""

    header: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before_word: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        indices = np.arange(len(values))
        max_value = int(values[-1])
        low_bits = max((max_value // len(values)).bit_length() - 1, 0)
        low_parts = (values & ((1 << low_bits) - 1)).astype(np.uint64)
        bit_offsets = indices * low_bits
        low = np.zeros(len(values) * low_bits // 64 + 2, "<u8")
        shift = (bit_offsets & 63).astype(np.uint64)
        np.add.at(low, bit_offsets >> 6, low_parts << shift)
        np.add.at(low, (bit_offsets >> 6) + 1, low_parts >> 1 >> (63 - shift))
        unary = np.zeros(64 * (((max_value >> low_bits) + len(values)) // 64 + 2), bool)
        unary[(values >> low_bits) + indices + 1] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(high)
        return cls(
            np.array([low_bits, max_value]),
            low,
            high,
            np.cumsum(popcounts, dtype=np.uint32) - popcounts,
        )

    @property
    def low_bits(self) -> int:
        return int(self.header[0])

    def at(self, indices: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones_before_word, indices, "right") - 1
        position = 64 * word + _select_in_word(
            self.high[word], indices - self.ones_before_word[word]
        )
        return (position - indices - 1) << self.low_bits | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self.header[1] + 1)
        high_parts = targets >> self.low_bits
        low_parts = targets & ((1 << self.low_bits) - 1)
        start = self._values_below(high_parts)
        end = self._values_below(high_parts + 1)
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            middle = (left + right) >> 1
            diff = self._low_parts(middle) - low_parts[active]
            is_equal[active[diff == 0]] = True
            left = np.where(diff < 0, middle + 1, left)
            right = np.where(diff < 0, right, middle)
            start[active], end[active] = left, right
            active = active[left < right]
        return start, is_equal

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.low_bits
        word = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = self.low[word] >> shift | self.low[word + 1] << 1 << (63 - shift)
        return bits.view(np.int64) & ((1 << self.low_bits) - 1)

    def _values_below(self, high_parts: np.ndarray) -> np.ndarray:
        """Count the values below each high part, i.e. the set bits before the zero bit that marks its start."""
        zeros_before_word = 64 * np.arange(len(self.high)) - self.ones_before_word
        word = np.searchsorted(zeros_before_word, high_parts, "right") - 1
        return (
            64 * word
            + _select_in_word(~self.high[word], high_parts - zeros_before_word[word])
            - high_parts
        )
