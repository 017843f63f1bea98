"""Varint encoding of non-negative integer sequences (7 bits per byte) to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the intermediate arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 2**16


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice `values[offsets[i]:offsets[i + 1]]` as one element of a binary array."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values & 127
        pending = np.flatnonzero(values >= 128)
        values = values[pending] >> 7
        positions = positions[pending] + 1
        data[positions - 1] |= 128
    return split_bytes(byte_offsets[offsets], data)


class VarintTable:
    """Lookup table of pre-encoded varints, for sequences that reuse the same values."""

    def __init__(self, values: np.ndarray) -> None:
        self._packed = pack(values, np.arange(len(values) + 1))

    def pack(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the equivalent of `pack(values[indices], offsets)` without re-encoding."""
        _, byte_offsets, data = self._packed.take(indices).buffers()
        return split_bytes(np.frombuffer(byte_offsets, np.int32)[offsets], data)


def split_bytes(byte_offsets: np.ndarray, data: pa.Buffer | np.ndarray) -> pa.Array:
    """Split raw bytes into a binary array at the given offsets."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a binary array of varints into a flat integer array."""
    data = concat_bytes(encoded)
    batches = [np.empty(0, np.int64)]
    while len(data):
        values, bytes_consumed = _unpack_prefix(data[:_BYTES_PER_BATCH])
        batches.append(values)
        data = data[bytes_consumed:]
    return np.concatenate(batches)


def _unpack_prefix(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Decode the complete varints in `data` and return them with the number of bytes consumed."""
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    pending, lookback = np.flatnonzero(widths > 1), 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (
            data[end_positions[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[widths[pending] > lookback]
    return values, end_positions[-1] + 1


def get_value_offsets(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each element's start offset in the output of `unpack`, plus the final end offset."""
    ends = np.cumsum(pc.binary_length(encoded).to_numpy())
    return np.concatenate(
        [[0], np.searchsorted(np.flatnonzero(concat_bytes(encoded) < 128), ends)]
    )


def concat_bytes(binary_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(binary_array.to_pylist()), np.uint8)
