"""Test token encoding, storage and packing against whole-text tokenizer output."""

import os
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridlake.llm.packing import Piece, assemble_sequences, best_fit, pack_documents
from gridlake.llm.token_store import TokenStore, read_token_store, write_token_store
from gridlake.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, Encoder
from gridlake.session import overridden_settings
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose

ROWS = [*((7 * i % 601 - 9, prose(i % 90, i)) for i in range(600)), *EDGE_CASE_ROWS]
# Fragments that can appear on either side of a text split boundary.
EDGE_CASE_FRAGMENTS = [
    *" \n\n\t\r\0ab1.,'é😀中\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "x" * 30,
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
    )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts), 0)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(t).tolist() for t in texts
    ]


def test_encodes_whole_text_when_tokenizer_does_not_support_splitting():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    text = "Two  lines,\nof TEXT."
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert Encoder(definition).encode(pa.array([text]), 7)[0].tolist() == [*expected, 7]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("tokens") / "the store")
    with overridden_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_documents_df(spark, ROWS),
            store_dir,
            dictionary_bytes=8192,
            shard_bytes=4096,
        )
    return store_dir


def test_store_round_trips_in_order_and_ignores_orphaned_shards(spark, store, ids_of):
    # Simulate a partial shard left by a failed task.
    Path(store, "part-0000000000-000000-lost.ids").write_bytes(b"IDZ1 torn")
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert_rows_equal(read_token_store(spark, store).drop("stored_bytes"), expected)


def test_single_documents_are_fetched_without_spark(store, ids_of):
    token_store = TokenStore(store)
    for doc_id, text in ROWS[:-1:40]:
        assert token_store.fetch(doc_id).tolist() == ids_of(text).tolist()
    with pytest.raises(KeyError):
        token_store.fetch(700)


def test_dictionary_improves_compression_of_short_documents(spark, store):
    short_documents = (
        read_token_store(spark, store).filter("n_tokens BETWEEN 50 AND 300").collect()
    )
    bytes_without_dictionary = sum(
        len(zstandard.compress(row.ids)) for row in short_documents
    )
    assert (
        sum(row.stored_bytes for row in short_documents)
        < 0.8 * bytes_without_dictionary
    )


def test_store_rejects_overwrite_and_detects_corrupt_dictionary(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, "one")])
    write_token_store(documents_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, str(tmp_path))
    # Simulate a corrupt compression dictionary.
    next(tmp_path.glob("*.zdict")).write_bytes(b"something else")
    with pytest.raises(ValueError, match="does not match"):
        TokenStore(str(tmp_path)).fetch(1)


def test_empty_tables(spark, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    assert pack_documents(make_documents_df(spark, [])).isEmpty()


def test_best_fit_selects_tightest_window_and_emits_fullest():
    pieces = (Piece(1, 0, length, length, b"") for length in [6, 7, 2, 5, 4, 10, 3])
    windows = [
        ([p.length for p in window_pieces], is_open)
        for window_pieces, is_open in best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([10], False), ([5, 3], True)]


def test_every_token_is_packed_exactly_once_with_low_padding(spark, ids_of):
    capacity = 256
    packed_df = pack_documents(
        make_documents_df(spark, ROWS, partitions=10), capacity, open_windows=8
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    expected = Counter()
    for doc_id, text in ROWS:
        ids = ids_of(text)
        chunks = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        expected.update(
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        )
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == expected

    sequences = []
    for sequence_id, group in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_pieces = list(group)
        lengths = [piece.length for piece in sequence_pieces]
        assert [piece.offset for piece in sequence_pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert sum(lengths) <= capacity
        sequences.append(
            (
                sequence_id,
                b"".join(p.ids for p in sequence_pieces).ljust(4 * capacity, b"\0"),
                lengths,
            )
        )
    assert_rows_equal(assemble_sequences(packed_df, capacity), sequences)
    assert (
        np.mean([sum(lengths) for *_, lengths in sequences if lengths != [capacity]])
        > 0.9 * capacity
    )
