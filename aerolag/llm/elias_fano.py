"""Compressed integer sequences that support vectorized lookups without decompression."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from aerolag.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class PackedIntegers:
    """Bit-packed integers with a fixed ``width`` of at most 56 bits."""

    width: int
    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> Self:
        """Pack the low ``width`` bits of each value."""
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return cls(
            width,
            np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)),
        )

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        bit_offsets = indices * self.width
        return words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1


@dataclass(frozen=True)
class EliasFano:
    """Monotone sequence using about ``log2(max_value / count) + 2`` bits per value, plus rank tables.

    The low bits of each value are packed. Value ``i`` with high part ``h`` sets bit ``h + i + 1``
    of ``high``, so values with that high part lie between the zeros of rank ``h`` and ``h + 1``.
    ``ones`` and ``zeros`` hold the cumulative bit counts before each 64-bit word.
    """

    low: PackedIntegers
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of non-negative integers."""
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.zeros(((max_value >> width) + len(values) + 3 + 63) // 64 * 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = lengths_to_offsets(np.bitwise_count(high))
        zeros = 64 * np.arange(len(ones)) - ones
        return cls(
            PackedIntegers.of(values, width),
            high,
            ones.astype("u4"),
            zeros.astype("u4"),
        )

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = self._select(indices, of_ones=True) - indices - 1
        return high << self.low.width | self.low.get(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self.low.width, int(self.zeros[-1]) - 2)
        low = targets & (1 << self.low.width) - 1
        left = self._select(high, of_ones=False) - high
        bucket_end = self._select(high + 1, of_ones=False) - high - 1
        right = bucket_end.copy()
        pending = np.flatnonzero(left < right)
        while len(pending):
            middle = (left[pending] + right[pending]) >> 1
            is_below = self.low.get(middle) < low[pending]
            left[pending] = np.where(is_below, middle + 1, left[pending])
            right[pending] = np.where(is_below, right[pending], middle)
            pending = pending[left[pending] < right[pending]]
        return left, (left < bucket_end) & (self.low.get(left) == low)

    def _select(self, ranks: np.ndarray, of_ones: bool) -> np.ndarray:
        """Return the position in ``high`` of the one or zero bit with each rank (select1/select0)."""
        rank_table = self.ones if of_ones else self.zeros
        word_idx = np.searchsorted(rank_table, ranks.astype("u4"), "right") - 1
        bits = self.high[word_idx] if of_ones else ~self.high[word_idx]
        remaining = (ranks - rank_table[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & (1 << half_width) - 1)
            in_upper_half = remaining >= count
            shift = in_upper_half * np.uint8(half_width)
            remaining -= count * in_upper_half
            bit_offsets += shift
            bits >>= shift
        return 64 * word_idx + bit_offsets
