"""On-disk token id store that compresses documents separately with a shared zstandard dictionary.

The dictionary improves compression of short documents, and an offset index allows random access to
a single document without reading any others. A store has this directory layout::

    <sha256>.zdict    the dictionary, named by its hash
    part-*.ids        shards: header, one zstandard frame per document, index, trailer
    catalog.parquet   the shards in ascending doc_id order, with their global token offsets

Each task attempt writes uniquely named shards, and the catalog is committed last. Orphaned shards
from failed attempts are not listed in the catalog, so they are never read.
"""

import hashlib
import struct
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from gridlake.llm.arrays import binary_array, counts_to_offsets, is_run_start
from gridlake.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from gridlake.llm.corpus import bounded_sample
from gridlake.llm.tokens import ID_TYPE, encoder_for, broadcast_tokenizer
from gridlake.storage import list_names, qualify_path, write_bytes

CATALOG_FILE = "catalog.parquet"

_MAGIC = b"IDZ1"
# Magic number, bytes per token id and SHA-256 of the dictionary.
_HEADER = struct.Struct("<4sB32s")
_ENTRY = struct.Struct("<?qQII")
_ENTRY_TYPE = np.dtype(
    [
        ("has_id", "?"),
        ("doc_id", "<i8"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
# Byte offset of the index.
_TRAILER = struct.Struct("<Q")

_SHARD_DDL = "file string, first_id long, last_id long, documents long, tokens long"
_SHARD_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["first_id", "last_id", "documents", "tokens"], pa.int64()),
    }
)
_MAX_SAMPLE_CHARS = 4096
_IDS_PER_BATCH = 1 << 20

Document = tuple[int | None, np.ndarray]


class TokenStore:
    """Access to a store's files, with or without Spark. ``root`` is a URI or an absolute path."""

    def __init__(self, root: str):
        uri = (
            root
            if root.startswith("/")
            else quote(root, safe=":/@").replace("s3a:", "s3:", 1)
        )
        self._file_system, self._path = FileSystem.from_uri(uri)

    def open(self, name: str) -> pa.NativeFile:
        return self._file_system.open_input_file(f"{self._path}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        return self._file_system.open_output_stream(
            f"{self._path}/{name}", None, 1 << 20
        )

    def dictionary(self, digest: bytes) -> zstandard.ZstdCompressionDict:
        """Load and verify the compression dictionary with the given SHA-256 digest."""
        with self.open(f"{digest.hex()}.zdict") as file:
            content = file.read()
        if hashlib.sha256(content).digest() != digest:
            raise ValueError(f"the dictionary {digest.hex()} does not match its hash")
        return zstandard.ZstdCompressionDict(content)

    def fetch(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids by reading a single frame; raise KeyError if not found."""
        range_filters = [("first_id", "<=", doc_id), ("last_id", ">=", doc_id)]
        shards = pq.read_table(
            f"{self._path}/{CATALOG_FILE}",
            filesystem=self._file_system,
            filters=range_filters,
        )
        for name in sorted(shards["file"].to_pylist()):
            with self.open(name) as file:
                reader = _ShardReader(self, file)
                entries = reader.index[reader.index["has_id"]]
                entry_idx = np.searchsorted(entries["doc_id"], doc_id)
                if entries["doc_id"][entry_idx] == doc_id:
                    return reader.read(entries[entry_idx : entry_idx + 1])
        raise KeyError(doc_id)


class _ShardReader:
    def __init__(self, folder: TokenStore, file: pa.NativeFile):
        magic, bytes_per_id, digest = _HEADER.unpack(file.read_at(_HEADER.size, 0))
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        index_end = file.size() - _TRAILER.size
        (index_start,) = _TRAILER.unpack(file.read_at(_TRAILER.size, index_end))
        self.index = np.frombuffer(
            file.read_at(index_end - index_start, index_start), _ENTRY_TYPE
        )
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._decompressor = zstandard.ZstdDecompressor(folder.dictionary(digest))

    def read(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids for a contiguous range of index entries."""
        offsets = counts_to_offsets(entries["size"]).tolist()
        frames = self._file.read_at(offsets[-1], int(entries["offset"][0]))
        decompressed = (
            self._decompressor.decompress(frames[start:end])
            for start, end in pairwise(offsets)
        )
        return np.frombuffer(b"".join(decompressed), self._id_type)


def _serialize(
    tokenizer: Broadcast, end_id: int, texts: pa.StringArray
) -> pa.BinaryArray:
    return binary_array(*encoder_for(tokenizer.value).encode(texts, end_id))


def _train_dictionary(
    texts_df: DataFrame, tokenizer: Broadcast, end_id: int, size: int, max_samples: int
) -> bytes:
    sample_df = bounded_sample(
        texts_df.select("text").filter(length("text") <= _MAX_SAMPLE_CHARS), max_samples
    )
    serialized_df = sample_df.select(
        apply_text_udf(partial(_serialize, tokenizer, end_id), "binary")
    )
    samples = sorted(bytes(row[0]) for row in serialized_df.collect())
    if sum(map(len, samples)) > size:
        with suppress(zstandard.ZstdError):
            return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    # Not enough training data: fall back to the raw samples, padded to the minimum dictionary size.
    return b"".join(samples)[-size:].rjust(8, b"\0")


def _encoded(tokenizer: Broadcast, end_id: int, batches: Batches) -> Iterator[Document]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            ids, offsets = encoder_for(tokenizer.value).encode(texts, end_id)
            yield from zip(
                batch["doc_id"][rows].to_pylist(),
                np.split(ids, offsets[1:-1]),
                strict=True,
            )


def _write_shards(
    documents: Iterator[Document],
    root: str,
    dictionary: bytes,
    level: int,
    shard_bytes: int,
) -> Batches:
    """Write one task's documents and yield per-shard metadata. Shard names sort in write order."""
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for shard_idx, first_doc in enumerate(documents):
        name = f"part-{TaskContext.get().partitionId():010}-{shard_idx:06}-{uuid4().hex}.ids"
        entries = bytearray()
        with TokenStore(root).create(name) as file:
            file.write(
                _HEADER.pack(
                    _MAGIC, first_doc[1].itemsize, hashlib.sha256(dictionary).digest()
                )
            )
            offset = _HEADER.size
            for doc_id, ids in chain([first_doc], documents):
                size = file.write(compressor.compress(ids.tobytes()))
                entries += _ENTRY.pack(
                    doc_id is not None, doc_id or 0, offset, size, len(ids)
                )
                offset += size
                if offset + len(entries) >= shard_bytes:
                    break
            file.write(entries + _TRAILER.pack(offset))
        index = np.frombuffer(entries, _ENTRY_TYPE)
        doc_ids = index["doc_id"][index["has_id"]]
        first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        catalog_row = [
            name,
            first_id,
            last_id,
            len(index),
            int(index["n_tokens"].sum()),
        ]
        yield pa.record_batch(
            [[value] for value in catalog_row], schema=_SHARD_ARROW_SCHEMA
        )


def write_token_store(
    documents: DataFrame,
    root: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    dictionary_bytes: int = 112_640,
    max_samples: int = 2000,
    level: int = 3,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    The dictionary is trained on at most ``max_samples`` short documents. ``root`` must not already
    contain a store, and must be accessible to both Hadoop and Arrow from every executor.

    Null or empty texts are stored as just ``end_id``, and long texts are not truncated. No rows are
    dropped: duplicate doc ids are adjacent and ordered by text hash, and null doc ids sort first.
    Empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    root = qualify_path(spark, root)
    if list_names(spark, root, CATALOG_FILE):
        raise FileExistsError(f"{root} already holds a token store")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    dictionary = _train_dictionary(
        texts_df, tokenizer, end_id, dictionary_bytes, max_samples
    )
    write_bytes(
        spark, f"{root}/{hashlib.sha256(dictionary).hexdigest()}.zdict", dictionary
    )

    def write_partition(batches: Batches) -> Batches:
        return _write_shards(
            _encoded(tokenizer, end_id, batches), root, dictionary, level, shard_bytes
        )

    sort_keys = [col("doc_id"), xxhash64("text")]
    shards_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_partition,
        _SHARD_DDL,
    )
    # The unpartitioned window runs in a single task, but there is only one row per shard.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("file"))
    shards_df.withColumn("start", cumulative_tokens - col("tokens")).write.parquet(
        f"{root}/{CATALOG_FILE}"
    )


def _read_shard(folder: TokenStore, name: str, start: int) -> Batches:
    with folder.open(name) as file:
        reader = _ShardReader(folder, file)
        token_offsets = counts_to_offsets(reader.index["n_tokens"])[:-1]
        batch_starts = np.flatnonzero(is_run_start(token_offsets // _IDS_PER_BATCH))
        for batch_start, batch_end in pairwise([*batch_starts, len(token_offsets)]):
            entries = reader.index[batch_start:batch_end]
            counts = entries["n_tokens"].astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": start + token_offsets[batch_start:batch_end],
                    "n_tokens": counts,
                    "stored_bytes": entries["size"].astype(np.int64),
                    "ids": binary_array(
                        reader.read(entries).astype(ID_TYPE), counts_to_offsets(counts)
                    ),
                }
            )


def read_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``stored_bytes`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers. A corrupt frame or dictionary raises an error.
    """
    root = qualify_path(spark, root)

    def read_partition(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(TokenStore(root), shard["file"], shard["start"])

    catalog_df = spark.read.parquet(f"{root}/{CATALOG_FILE}")
    schema = "doc_id long, start long, n_tokens long, stored_bytes long, ids binary"
    return map_batches(
        catalog_df.repartition(max(catalog_df.count(), 1)), read_partition, schema
    )
