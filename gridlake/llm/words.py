"""Vectorized word tokenization for batches of texts, without creating Python strings."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    counts_to_row_indices,
    runs,
)

SPACE = ord(" ")


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


# Translation tables for splitting on ASCII whitespace or on any non-alphanumeric ASCII character.
SPLIT_ON_WHITESPACE = _make_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def concatenate(
    texts: pa.StringArray, terminator: str = "\n"
) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``terminator``, and their offsets."""
    terminated = pc.binary_join_element_wise(texts, "", terminator)
    _, offsets_buffer, data_buffer = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return data_buffer[: offsets[-1]].to_pybytes(), offsets


def byte_counts(texts: pa.StringArray) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values in each text."""
    data, offsets = concatenate(texts, "")
    flat_indices = 256 * counts_to_row_indices(np.diff(offsets)) + np.frombuffer(
        data, np.uint8
    )
    return np.bincount(flat_indices, minlength=256 * len(texts)).reshape(-1, 256)


def entropy(counts: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy in bits of each row of counts, or 0 for an all-zero row."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return -(probs * np.log2(probs, out=np.zeros_like(probs), where=counts > 0)).sum(
        axis=1
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive word hashes into one hash, indexed by start position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, n):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_ngrams]
    return mix64(combined)


@dataclass
class Words:
    """The words of a batch of texts, as byte spans of the concatenated texts."""

    raw: bytes
    folded: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, translation_table: bytes) -> "Words":
        """Tokenize non-null ``texts`` using ``SPLIT_ON_WHITESPACE`` or ``SPLIT_ON_PUNCTUATION``."""
        raw, text_bounds = concatenate(texts)
        folded = raw.translate(translation_table)
        return cls(
            raw, folded, text_bounds, *runs(np.frombuffer(folded, np.uint8) != SPACE)
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """The offsets that delimit each text's words in the word arrays."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.folded, self.starts, self.ends - self.starts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every n-gram that does not cross a text boundary."""
        hashes = ngram_hashes(self.hashes, n)
        text_indices = self.owners[: len(hashes)]
        in_same_text = text_indices == self.owners[n - 1 :]
        return hashes[in_same_text], text_indices[in_same_text]

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(np.frombuffer(self.raw, np.uint8) & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_indices]
        extra_bytes = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, text_starts
        )
        return offsets - text_starts - extra_bytes
