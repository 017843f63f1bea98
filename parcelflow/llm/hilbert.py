"""Hilbert curve keys for random projections of unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES = 20
_BITS_PER_AXIS = 3
# Side length and maximum shift of a curve's hypercube, in standard deviations of the data.
_CUBE_SIDE = 6.0
_SHIFT = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of coordinates below 2**bits.

    See Skilling, "Programming the Hilbert curve", AIP Conference Proceedings 707, 2004.
    """
    axes = np.array(cells.T, np.int64, order="C")
    # From the top bit down, invert or swap the lower bits to match their sub-cube's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - level_bit))
            axis ^= swap_mask
            axes[0] ^= swap_mask | (low_mask * level_bit)
    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve whose hypercube is randomly rotated and offset from the data's centroid."""

    projection: np.ndarray
    corner: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> HilbertCurve:
        dimensions = sample.shape[1]
        basis, _ = np.linalg.qr(rng.normal(size=(max(dimensions, _AXES), _AXES)))
        stddev = np.maximum((sample @ basis[:dimensions]).std(axis=0), 1e-9)
        projection = basis[:dimensions] / (stddev * _CUBE_SIDE)
        shift = rng.uniform(-_SHIFT, _SHIFT, _AXES) / _CUBE_SIDE
        return cls(projection, (sample @ projection).mean(axis=0) - 0.5 + shift)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        cells = np.floor(
            (unit_vectors @ self.projection - self.corner) * 2**_BITS_PER_AXIS
        )
        return hilbert_keys(np.clip(cells, 0, 2**_BITS_PER_AXIS - 1), _BITS_PER_AXIS)
