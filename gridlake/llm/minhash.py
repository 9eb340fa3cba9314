"""Shingle sets, their MinHash signatures, and the inverted join within one block of sets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridlake.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    is_run_start,
    mix64,
    concat_ranges,
)
from gridlake.llm.words import SPLIT_ON_WHITESPACE, Words, ngram_hashes


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and how they are sketched.

    ``similarity`` is the least Jaccard similarity of their sets of ``shingle_words`` consecutive
    words. A pair of just that similarity falls short of the match threshold with a chance of at
    most ``miss_rate``, and the chance drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and self.shingle_words > 0):
            raise ValueError("similarity must lie in (0, 1] and shingles need a word")
        if self.match_threshold < 1:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @cached_property
    def match_threshold(self) -> int:
        """In how many coordinates two signatures must collide for their sets to be compared."""
        count, chance = self.coordinates, self.similarity
        masses = (
            math.comb(count, k) * chance**k * (1 - chance) ** (count - k)
            for k in range(count)
        )
        return sum(tail <= self.miss_rate for tail in accumulate(masses))

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.similarity).limit_denominator(10_000).as_integer_ratio()

    def suffices(self, overlap, size, other_size):
        """Whether sets of these sizes are similar at this overlap; for numbers, arrays, columns."""
        above, below = self._ratio
        return below * overlap >= above * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct 64-bit shingle hashes of each text, as a ragged array."""
        words = Words.of(texts, SPLIT_ON_WHITESPACE)
        # Zeros behind each text fill up the one shingle of a text that has too few words.
        gap = self.shingle_words - 1
        spaced = np.zeros(len(words.starts) + gap * len(texts), np.uint64)
        firsts = words.bounds[:-1] + gap * np.arange(len(texts))
        spaced[concat_ranges(firsts, words.counts)] = words.hashes
        counts = np.maximum(words.counts - gap, np.minimum(words.counts, 1))
        shingles = ngram_hashes(spaced, self.shingle_words)[
            concat_ranges(firsts, counts)
        ]
        bounds = counts_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct = is_run_start(shingles)
        distinct[bounds[:-1][counts > 0]] = True
        return shingles[distinct], counts_to_offsets(distinct)[bounds]

    def signatures(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each set's keys, one per coordinate, as a ragged array. An empty set has none.

        A key stands for the pair of a coordinate and the least value that the set takes in it.
        """
        filled = np.diff(bounds) > 0
        starts = bounds[:-1][filled]
        numbers = np.arange(1, self.coordinates + 1, dtype=np.uint64)
        least = np.empty((len(starts), self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, factor in enumerate(
            mix64(numbers * GOLDEN_RATIO_64) | np.uint64(1)
        ):
            np.multiply(shingles, factor, out=permuted)
            least[:, coordinate] = np.minimum.reduceat(permuted, starts)
        keys = mix64(least) + numbers
        return keys.view(np.int64).ravel(), counts_to_offsets(filled * self.coordinates)


class ShingleSet(NamedTuple):
    """A shingle set in the join. Those of one ``component`` are known to be connected."""

    component: int
    prefix: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


class IndexBlock:
    """A bounded number of resident sets, posted under the keys of their signatures."""

    def __init__(self, scheme: MinHash, residents: Sequence[ShingleSet]):
        self._scheme = scheme
        self._residents = residents
        self._sizes = np.array([len(member.shingles) for member in residents])
        self._signatures = np.array([member.signature for member in residents])
        order = np.argsort(self._signatures, axis=None)
        self._keys = self._signatures.ravel()[order]
        self._posted = order // scheme.coordinates
        self._shingles = np.sort(
            np.concatenate([member.shingles for member in residents])
        )
        self._components = np.array([member.component for member in residents])

    def _candidates(self, probe: ShingleSet, component: int) -> np.ndarray:
        """Residents of other components that reach the match threshold, best first.

        Only the lists of the probe's prefix are merged. Its other lists are the long ones; they are
        skipped, and the residents found so far are looked up in them.
        """
        starts = np.searchsorted(self._keys, probe.prefix, "left")
        ends = np.searchsorted(self._keys, probe.prefix, "right")
        met = np.zeros(len(self._residents), bool)
        met[self._posted[concat_ranges(starts, ends - starts)]] = True
        found = np.flatnonzero(met & (self._components != component))
        collisions = (self._signatures[found] == probe.signature).sum(axis=1)
        retained = np.count_nonzero(collisions >= self._scheme.match_threshold)
        return found[np.argsort(-collisions, kind="stable")[:retained]]

    def _within_reach(
        self, probe: ShingleSet, candidates: np.ndarray, is_resident: bool
    ) -> np.ndarray:
        """Those candidates that would be similar if they had all that the block shares with it."""
        places = np.searchsorted(self._shingles, probe.shingles) + is_resident
        shared = np.count_nonzero(
            self._shingles.take(places, mode="clip") == probe.shingles
        )
        sizes = self._sizes[candidates]
        best_overlaps = np.minimum(sizes, shared)
        return candidates[
            self._scheme.suffices(best_overlaps, sizes, len(probe.shingles))
        ]

    def _is_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        return self._scheme.suffices(
            len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
        )

    def _link(self, probe: ShingleSet, component: int, is_resident: bool) -> list[int]:
        """Merge the probe's component with those of the residents similar to it, and list these."""
        candidates = self._candidates(probe, component)
        joined = []
        if len(candidates) > 1:
            candidates = self._within_reach(probe, candidates, is_resident)
        for number in candidates.tolist():
            other = int(self._components[number])
            partner = self._residents[number]
            if other != component and self._is_similar(
                probe.shingles, partner.shingles
            ):
                joined.append(other)
                component, absorbed = sorted((component, other))
                self._components[self._components == absorbed] = component
        return joined

    def resident_links(self) -> list[tuple[int, int]]:
        """Each resident's component, and the least one that similar residents connect it with."""
        for number, member in enumerate(self._residents):
            self._link(member, int(self._components[number]), is_resident=True)
        before = (member.component for member in self._residents)
        return list(zip(before, self._components.tolist(), strict=True))

    def visitor_links(self, visitor: ShingleSet) -> list[tuple[int, int]]:
        """The visitor's component, and each other one in which it has a similar resident."""
        joined = self._link(visitor, visitor.component, is_resident=False)
        return [(visitor.component, other) for other in joined]
