"""Tokenization and word shape features for the PII tagger.

A token is a run of letters and digits, or any other single visible character. Every code point
is first mapped to one byte, so offsets are measured in code points.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from gridlake.llm.arrays import HashIndex, counts_to_offsets, hash_spans, concat_ranges
from gridlake.llm.crf import CONTEXT_RADIUS, TokenSequence

# Sentinel bytes for the padding between texts and for non-ASCII characters.
_BORDER = 0
_OTHER_UPPER = 128
_OTHER_LETTER = 129
_OTHER_SIGN = 130
_UPPER = 1
_LOWER = 2
_DIGIT = 4
_NOT_HEX = 8
_CAPITAL = 16

_MAX_TOKEN_LENGTH = 23
# Word lengths are bucketed because exact length only matters for numbers.
_LENGTH_BUCKETS = np.array([0, 1, 2, 3] + [4] * (_MAX_TOKEN_LENGTH - 3))
_NUM_SHAPES = 256 + 2 * _CAPITAL * (_MAX_TOKEN_LENGTH + 1)
# Three gap types (no gap, after a space, start of line) crossed with the character class flags.
_NUM_SPACINGS = 3 * _NOT_HEX


def _char_to_byte(character: str) -> int:
    if character.isspace():
        return ord("\n" if character == "\n" else " ")
    if character.isascii() and character.isprintable():
        return ord(character)
    if character.isdecimal():
        return ord("0")
    if unicodedata.category(character)[0] in "LM":
        return _OTHER_UPPER if character.isupper() else _OTHER_LETTER
    return _OTHER_SIGN


@cache
def _char_to_byte_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to a byte. Higher ones use the last entry."""
    return np.array(
        [_char_to_byte(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def _char_class_flags(byte: int) -> int:
    char = bytes([{_OTHER_UPPER: ord("Z"), _OTHER_LETTER: ord("z")}.get(byte, byte)])
    is_non_hex_letter = char.isalpha() and char.lower() > b"f"
    return (
        _UPPER * char.isupper()
        + _LOWER * char.islower()
        + _DIGIT * char.isdigit()
        + _NOT_HEX * is_non_hex_letter
    )


_CHAR_CLASS_TABLE = bytes(map(_char_class_flags, range(256)))


def feature_count(cue_words: HashIndex) -> int:
    """Return the number of features for the given cue word vocabulary."""
    return _NUM_SHAPES + _NUM_SPACINGS + 1 + len(cue_words)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. ``origins`` holds the start offset of each text."""

    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    spacings: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Tokens":
        """Tokenize ``texts``, padding each with border tokens on both sides."""
        padding = " " * CONTEXT_RADIUS
        code_points = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        codes = _char_to_byte_table().take(code_points, mode="clip")
        pad_offsets = counts_to_offsets([len(text) + CONTEXT_RADIUS for text in texts])
        codes[concat_ranges(pad_offsets, np.full(len(pad_offsets), CONTEXT_RADIUS))] = (
            _BORDER
        )
        data = codes.tobytes()
        char_flags = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)

        in_word = char_flags > 0
        is_visible = (codes != ord(" ")) & (codes != ord("\n"))
        continues_word = in_word[1:] & in_word[:-1]
        starts = np.flatnonzero(is_visible & np.append(True, ~continues_word))
        ends = np.flatnonzero(is_visible & np.append(~continues_word, True)) + 1

        token_flags = np.bitwise_or.reduceat(char_flags, starts).astype(np.int64)
        lengths = np.minimum(ends - starts, _MAX_TOKEN_LENGTH)
        has_digit = token_flags & _DIGIT > 0
        capital_flags = _CAPITAL * (char_flags[starts] & _UPPER)
        shape_flags = (
            np.where(has_digit, token_flags, token_flags | _NOT_HEX) + capital_flags
        )
        length_buckets = np.where(has_digit, lengths, _LENGTH_BUCKETS[lengths])
        word_shapes = 256 + shape_flags * (_MAX_TOKEN_LENGTH + 1) + length_buckets
        prev_codes = codes[starts - 1]
        gaps = (prev_codes == ord(" ")) + 2 * (
            (prev_codes == ord("\n")) | (prev_codes == _BORDER)
        )
        return cls(
            origins=pad_offsets[:-1] + CONTEXT_RADIUS,
            starts=starts,
            ends=ends,
            shapes=np.where(token_flags > 0, word_shapes, codes[starts]),
            spacings=gaps * _NOT_HEX + token_flags % _NOT_HEX,
            hashes=hash_spans(data.lower(), starts, ends - starts),
        )

    @property
    def is_alphabetic(self) -> np.ndarray:
        """Whether each token consists only of letters."""
        return np.isin(self.spacings % _NOT_HEX, [_UPPER, _LOWER, _UPPER + _LOWER])

    def chain(self, cue_words: HashIndex) -> TokenSequence:
        """Build the CRF input from each token's shape, spacing and ``cue_words`` match, if any."""
        cue_ids = np.zeros(len(self.starts), np.int64)
        found, cue_indices = cue_words.find(self.hashes)
        cue_ids[found] = cue_indices + 1
        packed = (cue_ids * _NUM_SPACINGS + self.spacings) * _NUM_SHAPES + self.shapes
        encoded = pa.array(packed).dictionary_encode()
        cue_spacing_ids, shapes = np.divmod(encoded.dictionary.to_numpy(), _NUM_SHAPES)
        cue_ids, spacings = np.divmod(cue_spacing_ids, _NUM_SPACINGS)
        features = np.column_stack(
            [shapes, _NUM_SHAPES + spacings, _NUM_SHAPES + _NUM_SPACINGS + cue_ids]
        )
        return TokenSequence(
            encoded.indices.to_numpy().astype(np.int64),
            features,
            self.shapes == _BORDER,
        )
