"""NumPy utilities for ragged arrays and 64-bit hashing.

A ragged array is stored as flat ``values`` plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row element counts to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Convert per-row element counts to the row index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values. Zero maps to zero."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset in ``data``, zero-padding the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Mask 64-bit integers to their lowest ``n_bytes`` bytes (0 to 8)."""
    return values & _LOW_BYTE_MASKS[n_bytes]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each span of ``data``. Spans must be non-empty."""
    n_chunks = (lengths + 7) >> 3
    offsets = 8 * concat_ranges(np.zeros_like(starts), n_chunks)
    remaining = np.repeat(lengths, n_chunks) - offsets
    chunks = low_bytes(
        uint64_windows(data)[np.repeat(starts, n_chunks) + offsets],
        np.minimum(remaining, 8),
    )
    return np.add.reduceat(
        mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(n_chunks)[:-1],
    )


class HashIndex:
    """An immutable index of distinct 64-bit hashes, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self._rows = np.argsort(keys)
        self._keys = keys[self._rows]
        self._shift = 64 - min(len(keys).bit_length() + 5, 24)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[self._slots(keys)] = True

    def __len__(self) -> int:
        return len(self._keys)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each match in ``hashes`` and in the original key array."""
        positions = np.flatnonzero(self._occupied[self._slots(hashes)])
        candidates = hashes[positions]
        key_indices = np.minimum(np.searchsorted(self._keys, candidates), len(self) - 1)
        is_match = self._keys[key_indices] == candidates
        return positions[is_match], self._rows[key_indices[is_match]]


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def matrix_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
