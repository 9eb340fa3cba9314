"""Tokenize texts with the ``tokenizers`` library, caching the token ids of repeated words.

A byte-level tokenizer never merges across certain boundaries, such as before a word's leading
space. Texts are split into pieces at those boundaries, and only pieces missing from a fixed-size
cache are sent to the tokenizer. The result is identical to tokenizing the whole text.
"""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridlake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    counts_to_offsets,
    low_bytes,
    mix64,
    uint64_windows,
    concat_ranges,
)
from gridlake.llm.words import SPACE, concatenate

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

# The cache uses 17 MB per Python worker.
_SLOT_BITS = 19
_KEY_BYTES = 15
_SLOT_IDS = 8
_WORDS_PER_CALL = 64

_BYTES = np.arange(256)
_IS_VISIBLE = (_BYTES > SPACE) & (_BYTES < 0x7F)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,!?;:"))
# In UTF-8, non-ASCII whitespace always starts with the byte C2, E1, E2 or E3.
_BEGINS_NON_SPACE = _IS_VISIBLE | (
    (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, defaulting to the one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class _TokenCache:
    """Direct-mapped cache of token ids for recently seen short pieces, keyed by their bytes."""

    def __init__(self, id_type: np.dtype):
        self._keys = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self.counts = np.zeros(1 << _SLOT_BITS, np.uint8)
        self.ids = np.zeros(_SLOT_IDS << _SLOT_BITS, id_type)

    @staticmethod
    def locate(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache key (its leading bytes and length) and slot."""
        windows = uint64_windows(data + bytes(8))
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        key_low, key_high = (
            low_bytes(
                windows[starts + key_offset],
                np.clip(lengths - key_offset, 0, min(8, _KEY_BYTES - key_offset)),
            )
            for key_offset in (0, 8)
        )
        key_high |= np.minimum(lengths, 255).astype(np.uint64) << 56
        slots = mix64(key_low * GOLDEN_RATIO_64 + key_high) >> (64 - _SLOT_BITS)
        return np.column_stack([key_low, key_high]), slots.view(np.int64)

    def holds(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        differences = self._keys.take(slots, axis=0) ^ keys
        return (differences[:, 0] | differences[:, 1]) == 0

    def add(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        counts = np.diff(offsets)
        cacheable = np.flatnonzero(
            (keys[:, 1] >> 56 <= _KEY_BYTES) & (counts <= _SLOT_IDS)
        )
        slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_per_slot]
        counts = counts[selected]
        self._keys[slots], self.counts[slots] = keys[selected], counts
        self.ids[concat_ranges(slots * _SLOT_IDS, counts)] = ids[
            concat_ranges(offsets[selected], counts)
        ]


class Encoder:
    """Tokenizer built from JSON that encodes without truncation, padding or special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level token strings have one character per byte.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")
        config = json.loads(tokenizer_json)
        self._may_follow_cut = _BEGINS_NON_SPACE.copy()
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._may_follow_cut[content[0]], self._token_bytes[token["id"]] = (
                False,
                len(content),
            )
        self._memo = _TokenCache(self.id_type) if self._allows_cuts(config) else None

    @staticmethod
    def _allows_cuts(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(char in model["vocab"] for char in ByteLevel.alphabet())
            and not any(
                map(
                    model.get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or set(token["content"]) & set(" \n.,!?;:")
                for token in config["added_tokens"]
            )
        )

    def _piece_bounds(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Split before a word's leading space or trailing punctuation, and around lone newlines."""
        byte_values = np.frombuffer(b" " + data + b" ", np.uint8)
        prev_bytes = byte_values[:-2]
        curr_bytes = byte_values[1:-1]
        next_bytes = byte_values[2:]
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(curr_bytes == SPACE)
        is_boundary[spaces] = self._may_follow_cut[next_bytes[spaces]]
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        punctuation = np.flatnonzero(_IS_PUNCTUATION.take(curr_bytes))
        is_boundary[punctuation] = _IS_ALPHANUMERIC[prev_bytes[punctuation]]
        newlines = np.flatnonzero(curr_bytes == ord("\n"))
        newlines = newlines[_IS_VISIBLE[prev_bytes[newlines]]]
        is_boundary[newlines] = True
        is_boundary[newlines[self._may_follow_cut[next_bytes[newlines]]] + 1] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(id_lists), self.id_type
        ), counts_to_offsets(list(map(len, id_lists)))

    def _tokenize_in_phrases(
        self, pieces: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pieces, concatenating them at safe boundaries to amortize per-call overhead."""
        data, offsets = concatenate(pieces, "")
        byte_values = np.frombuffer(data + b" ", np.uint8)
        starts = offsets[:-1]
        can_merge = (byte_values[starts] == SPACE) & self._may_follow_cut[
            byte_values[starts + 1]
        ]
        can_merge &= np.diff(offsets) > 1
        can_merge[::_WORDS_PER_CALL] = False
        phrases = binary_array(
            byte_values, np.append(starts[~can_merge], len(data))
        ).view(pa.string())
        ids, _ = self._tokenize(phrases)
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _tokenize_in_pieces(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concatenate(texts, "")
        piece_offsets = self._piece_bounds(data, text_offsets)
        keys, slots = self._memo.locate(data, piece_offsets)
        is_hit = self._memo.holds(keys, slots)
        miss_idx = np.flatnonzero(~is_hit)
        pieces = binary_array(np.frombuffer(data, np.uint8), piece_offsets).view(
            pa.string()
        )
        distinct_misses = pieces.take(miss_idx).dictionary_encode()
        dict_idx = distinct_misses.indices.to_numpy()
        new_ids, new_offsets = self._tokenize_in_phrases(distinct_misses.dictionary)

        counts = self._memo.counts[slots].astype(np.int64)
        counts[miss_idx] = np.diff(new_offsets)[dict_idx]
        from_cache = np.repeat(is_hit, counts)
        ids = np.empty(len(from_cache), self.id_type)
        ids[from_cache] = self._memo.ids[
            concat_ranges(slots[is_hit] * _SLOT_IDS, counts[is_hit])
        ]
        ids[~from_cache] = new_ids[
            concat_ranges(new_offsets[dict_idx], counts[miss_idx])
        ]

        representative_idx = np.empty(len(distinct_misses.dictionary), np.int64)
        representative_idx[dict_idx] = miss_idx
        self._memo.add(
            keys[representative_idx], slots[representative_idx], new_ids, new_offsets
        )
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, as a ragged array of ``id_type``."""
        ids, offsets = (
            self._tokenize_in_pieces(texts) if self._memo else self._tokenize(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, so that its token cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)
