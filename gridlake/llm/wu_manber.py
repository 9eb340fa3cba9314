"""Wu-Manber multi-pattern search over byte strings.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The text is divided into
lanes that advance in lockstep, so the shift loop can be vectorized with NumPy.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from gridlake.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    hash_spans,
    low_bytes,
    uint64_windows,
)

_LANE_BYTES = 256
_LONG_PATTERN_BYTES = 32
_MAX_SUFFIX_BYTES = 64


class _LengthBucket:
    """Shift and hash tables for patterns of similar length, built from equal-length suffixes."""

    def __init__(self, patterns: list[bytes]):
        self._patterns = frozenset(patterns)
        self._span = suffix_length = min(_MAX_SUFFIX_BYTES, *map(len, patterns))
        self._block = min(suffix_length, 8, max(3, suffix_length // 2))
        suffixes = b"".join(pattern[-suffix_length:] for pattern in patterns)
        ends = suffix_length * np.arange(1, len(patterns) + 1)

        max_shift = suffix_length - self._block + 1
        self._bits = min((len(patterns) * max_shift).bit_length() + 2, 25)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        windows = uint64_windows(suffixes)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(windows, ends - shift)] = shift

        lengths_by_hash = defaultdict(set)
        suffix_hashes = self._suffix_hashes(suffixes, ends).tolist()
        for suffix_hash, pattern in zip(suffix_hashes, patterns, strict=True):
            lengths_by_hash[suffix_hash].add(len(pattern))
        self._bucket_index = HashIndex(np.array(list(lengths_by_hash), np.uint64))
        self._bucket_lengths = [tuple(lengths) for lengths in lengths_by_hash.values()]

    def _block_hashes(self, windows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks = low_bytes(windows[ends - self._block], self._block)
        return (blocks * GOLDEN_RATIO_64 >> (64 - self._bits)).view(np.int64)

    def _suffix_hashes(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        return hash_spans(data, ends - self._span, np.full(len(ends), self._span))

    def _stops(self, text: bytes) -> np.ndarray:
        """Return candidate match end offsets: the scanned positions whose shift is zero."""
        windows = uint64_windows(text)
        ends = np.arange(self._span, len(text) + 1, _LANE_BYTES)
        lane_limits = np.minimum(ends + _LANE_BYTES, len(text) + 1)
        candidates = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._block_hashes(windows, ends)]
            candidates.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < lane_limits
            ends = ends[is_active]
            lane_limits = lane_limits[is_active]
        return np.concatenate(candidates)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        candidates = self._stops(text)
        found, buckets = self._bucket_index.find(self._suffix_hashes(text, candidates))
        for end, bucket in zip(
            candidates[found].tolist(), buckets.tolist(), strict=True
        ):
            # One set lookup per length, regardless of how many patterns in the bucket share it.
            for length in self._bucket_lengths[bucket]:
                if (
                    length <= end
                    and (substring := text[end - length : end]) in self._patterns
                ):
                    yield end - length, substring


class WuManber:
    """A multi-pattern matcher for non-empty ``patterns``.

    The shortest pattern limits the maximum shift, so short patterns get separate tables.
    """

    def __init__(self, patterns: Iterable[bytes]):
        by_length = defaultdict(list)
        for pattern in patterns:
            by_length[min(len(pattern), _LONG_PATTERN_BYTES).bit_length()].append(
                pattern
            )
        self._classes = [_LengthBucket(group) for group in by_length.values()]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` for every match, including overlaps, in arbitrary order."""
        for length_bucket in self._classes:
            yield from length_bucket.find(text)
