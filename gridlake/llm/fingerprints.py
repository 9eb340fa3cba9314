"""Compact document fingerprints using one-permutation MinHash in native Spark expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
(Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin copies the first non-empty bin
in a probe sequence that depends only on its index (Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing", 2017). Only a few low-order bits are stored per bin, and similarity
estimates are corrected for random collisions (Li and König, "b-Bit Minwise Hashing", 2010).

All computation is per row, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

_DIRECT_PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class OnePermutationHasher:
    """Computes fingerprints of ``bins * bits`` bits from shingles of ``shingle_words`` words."""

    bins: int = 256
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.shingle_words < 1:
            raise ValueError(
                "bits must be a power of two up to 32, and shingles need a word"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and fill at least 64 bits")

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        n_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
        return transform(
            sequence(lit(0), n_shingles - 1),
            lambda i: xxhash64(
                *(get(word_hashes, i + k) for k in range(self.shingle_words))
            ),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null if the bin is empty.

        Each bin's largest possible value is used as a sentinel for an empty bin.
        """
        mask = (1 << self._value_bits) - 1
        bin_ids = sequence(lit(-self.bins // 2), lit(self.bins // 2 - 1))
        sentinels = transform(
            bin_ids,
            lambda bin_id: shiftleft(bin_id.cast("long"), self._value_bits).bitwiseOR(
                mask
            ),
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, i: Column) -> Column:
                diff_bits = value.bitwiseXOR(get(sorted_hashes, i - 1))
                return (i == 0) | (shiftright(diff_bits, self._value_bits) != 0)

            return F.filter(sorted_hashes, is_bin_start)

        minima = _let(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(
            minima, lambda value: when(value.bitwiseAND(mask) != mask, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins with values from non-empty ones.

        After a fixed number of hash probes, fall back to the first non-empty bin in hash order.
        This guarantees that probing terminates even for a text with a single shingle.
        """
        mask = self.bins - 1

        def fill_empty_bins(filled_bins: Column) -> Column:
            def resolve_bin(value: Column, bin_id: Column) -> Column:
                probes = [
                    xxhash64(bin_id, lit(-1 - attempt))
                    for attempt in range(_DIRECT_PROBES)
                ]
                sort_keys = transform(
                    filled_bins,
                    lambda other: xxhash64(bin_id, other).bitwiseAND(~mask) + other,
                )
                sources = (
                    probe.bitwiseAND(mask) for probe in (*probes, array_min(sort_keys))
                )
                return coalesce(
                    value, *(get(minima, source.cast("int")) for source in sources)
                )

            return transform(minima, resolve_bin)

        bin_ids = transform(
            minima, lambda value, bin_id: when(value.isNotNull(), bin_id)
        )
        return _let(
            F.filter(bin_ids, lambda bin_id: bin_id.isNotNull()), fill_empty_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bin(acc: Column, bin_id: Column) -> Column:
            # Salt with the bin id so random collisions are independent when bins share a value.
            low_bits = xxhash64(get(values, bin_id), bin_id).bitwiseAND(
                (1 << self.bits) - 1
            )
            return shiftleft(acc, self.bits).bitwiseOR(low_bits)

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)),
            lambda start: aggregate(
                sequence(start, start + bins_per_word - 1),
                lit(0).cast("long"),
                append_bin,
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit integers.

        The text is lowercased and split on ASCII whitespace. A text shorter than one shingle is
        treated as a single shingle, so null, empty and blank texts share the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        hashes = _let(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        return _let(_let(self._bin_minima(hashes), self._densified), self._packed)

    def likeness(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprints."""
        lsb_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def add_mismatches(acc: Column, word: Column) -> Column:
            any_bit = word
            for shift in range(1, self.bits):
                any_bit = any_bit.bitwiseOR(shiftrightunsigned(word, shift))
            return acc + bit_count(any_bit.bitwiseAND(lsb_mask))

        mismatches = aggregate(
            zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), lit(0), add_mismatches
        )
        expected_random_mismatches = self.bins * (1 - 0.5**self.bits)
        return 1 - least(mismatches / expected_random_mismatches, lit(1.0))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda w: lpad(F.hex(w), 16, "0")), "")
    )


def fingerprint_documents(
    documents: DataFrame, hasher: OnePermutationHasher = OnePermutationHasher()
) -> DataFrame:
    """Return one ``doc_id`` and ``fingerprint`` row per input row, including duplicates."""
    return documents.select(
        "doc_id", hasher.fingerprint(col("text")).alias("fingerprint")
    )
