"""Elias-Fano encoding of sorted integers, using about 2 + log2(average gap) bits per value.

The low bits of each value are bit-packed. The high bits of the i-th value, plus i, give the position
of a set bit in a bit vector. Lookups are vectorised and run directly on the encoded data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_ONE = np.uint64(1)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Position of the n-th set bit in a byte, indexed by 8 * byte + n.
_SELECT_IN_BYTE_TABLE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


def serialise_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Serialise arrays to bytes: a header with their count and sizes, then 8-byte-aligned data."""
    header = np.array([len(arrays), *(array.nbytes for array in arrays)], np.int64)
    padded = (
        np.pad(array.view(np.uint8), (0, -array.nbytes % 8))
        for array in (header, *arrays)
    )
    return np.concatenate(list(padded))


def deserialise_arrays(image: np.ndarray) -> list[np.ndarray]:
    """Return a zero-copy byte view of each array in a serialised buffer."""
    header = image.view(np.int64)
    arrays, offset = [], 8 * (1 + header[0])
    for size in header[1 : 1 + header[0]]:
        arrays.append(image[offset : offset + size])
        offset += size + -size % 8
    return arrays


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing integers as an Elias-Fano byte buffer."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

    low_bits = (values & ((1 << low_width) - 1)).view(np.uint64)
    word_idx, shift = _word_and_shift(np.arange(count) * low_width)
    packed_lows = np.zeros(count * low_width // 64 + 2, np.uint64)
    np.add.at(packed_lows, word_idx, low_bits << shift)
    np.add.at(packed_lows, word_idx + 1, (low_bits >> _ONE) >> (63 - shift))

    bit_vector = np.zeros(64 * ((count + (max_value >> low_width) + 1) // 64 + 1), bool)
    bit_vector[(values >> low_width) + np.arange(count)] = True
    packed_highs = np.packbits(bit_vector, bitorder="little")
    return serialise_arrays(
        [np.array([count, max_value, low_width]), packed_lows, packed_highs]
    )


def _word_and_shift(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


class EliasFano:
    """A view of an encoded sequence, with a rank index of the ones and zeros before each word."""

    def __init__(self, image: np.ndarray) -> None:
        header, self._lows, self._highs = (
            part.view(np.uint64) for part in deserialise_arrays(image)
        )
        self._count, self._largest, self._width = map(int, header)
        popcounts = np.bitwise_count(self._highs)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, ones=True) - indices
        return (high << self._width) | self._low(indices)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._largest + 1)
        high = targets >> self._width
        low = targets & ((1 << self._width) - 1)
        # The h-th zero terminates the bucket of values whose high bits equal h.
        bucket_end = self._select(high, ones=False) - high
        prev_high = np.maximum(high - 1, 0)
        left = np.where(high > 0, self._select(prev_high, ones=False) - prev_high, 0)

        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low(middle) < low[active]
            left[active] = np.where(is_below, middle + 1, left[active])
            right[active] = np.where(is_below, right[active], middle)
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low(left) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = _word_and_shift(indices * self._width)
        bits = (self._lows[word_idx] >> shift) | (
            (self._lows[word_idx + 1] << _ONE) << (63 - shift)
        )
        return bits.view(np.int64) & ((1 << self._width) - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit positions of the ones (select1) or zeros (select0) with the given ranks."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._highs[word_idx] if ones else ~self._highs[word_idx]
        rank = (ranks - prefix_counts[word_idx]).view(np.uint64)
        # One multiplication prefix-sums the byte popcounts; one subtraction compares all eight sums.
        sums = np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        shift = (
            np.bitwise_count(
                ((rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - sums) & _BYTE_MSB_MASK
            )
            * 8
        )
        rank -= ((sums << np.uint64(8)) >> shift) & 255
        bit_in_byte = _SELECT_IN_BYTE_TABLE[
            (((word >> shift) & 255) * 8 + rank).view(np.int64)
        ]
        return 64 * word_idx + shift + bit_in_byte
