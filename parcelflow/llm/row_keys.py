"""Sort and count rows of small integers by packing each row into a single integer key.

Sorting the keys directly is several times faster than an argsort.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_numbers(starts: np.ndarray) -> np.ndarray:
    return starts.astype(np.int64).cumsum() - 1


class RowKeys:
    """Bit-packed keys, one per row, that preserve the rows' lexicographic order."""

    def __init__(self, columns: Sequence[np.ndarray]) -> None:
        self._keys = np.zeros(len(columns[0]), np.int64)
        used_bits = 0
        self._fields: list[tuple[int, np.ndarray | None]] = []
        for column in columns:
            bit_width = int(column.max()).bit_length()
            prefixes = None
            if used_bits + bit_width > 63:
                # The next column would overflow the key, so replace each key with its dense rank.
                prefixes, self._keys = np.unique(self._keys, return_inverse=True)
                used_bits = len(prefixes).bit_length()
            self._keys <<= bit_width
            self._keys |= column
            self._fields.append((bit_width, prefixes))
            used_bits += bit_width

    def counted(
        self, weights: np.ndarray | None = None
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct rows as columns, along with their counts or summed weights."""
        keys = np.sort(self._keys)
        starts = np.flatnonzero(run_starts(keys))
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        if weights is not None:
            weighted = np.flatnonzero(weights != 1)
            np.add.at(
                counts,
                np.searchsorted(keys, self._keys[weighted]),
                weights[weighted] - 1,
            )
        columns = []
        for bit_width, prefixes in reversed(self._fields):
            columns.append(keys.astype(np.int32) & ((1 << bit_width) - 1))
            keys >>= bit_width
            keys = keys if prefixes is None else prefixes[keys]
        return columns[::-1], counts

    def numbers(self) -> np.ndarray:
        """Return the zero-based dense rank of each row."""
        ranks = np.empty(len(self._keys), np.int32)
        ranks[np.argsort(self._keys)] = run_numbers(run_starts(np.sort(self._keys)))
        return ranks
