"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A document is split only if it exceeds the sequence length, into full sequences and one shorter
piece. Each task keeps a fixed number of bins (windows) open, adds each piece to the fullest bin it
fits in, and emits the fullest bin when it fits in none (Csirik and Johnson, "Bounded Space On-Line
Bin Packing: Best is Better than First", 2001). Only bins still open at the end are shuffled: those
from a few tasks are repacked together, longest piece first.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
)

from gridlake.llm.batches import Batches, map_batches, iter_text_chunks, sanitize_text
from gridlake.llm.tokens import ID_TYPE, encoder_for, broadcast_tokenizer
from gridlake.storage import materialize

_TASKS_PER_MERGE = 8
_IDS_PER_BATCH = 1 << 20

_PIECE_DDL = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, merge_group long"
)
_PIECE_ARROW_SCHEMA = pa.schema(
    (name, pa.binary() if type_name == "binary" else pa.int64())
    for name, type_name in map(str.split, _PIECE_DDL.split(","))
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield each bin's pieces and whether the bin was still open at the end of the input."""
    get_free_space = itemgetter(0)
    bins: list[tuple[int, list[Piece]]] = []
    for piece in pieces:
        best_index = bisect_left(bins, piece.length, key=get_free_space)
        free_space, contents = (
            bins.pop(best_index) if best_index < len(bins) else (capacity, [])
        )
        contents.append(piece)
        if free_space == piece.length:
            yield contents, False
            continue
        if len(bins) == open_windows:
            yield bins.pop(0)[1], False
        insort(bins, (free_space - piece.length, contents), key=get_free_space)
    yield from ((contents, True) for _, contents in bins)


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            token_ids, offsets = encoder_for(tokenizer.value).encode(texts, end_id)
            token_ids = token_ids.astype(ID_TYPE)
            doc_ids = batch["doc_id"][rows].to_pylist()
            for doc_id, (doc_start, doc_end) in zip(
                doc_ids, pairwise(offsets.tolist()), strict=True
            ):
                for start in range(doc_start, doc_end, capacity):
                    chunk = token_ids[start : min(start + capacity, doc_end)]
                    yield Piece(
                        doc_id,
                        start - doc_start,
                        len(chunk),
                        doc_end - doc_start,
                        chunk.tobytes(),
                    )


def _to_record_batches(
    bins: Iterable[tuple[list[Piece], int | None]], phase: int, capacity: int
) -> Batches:
    """Convert bins to record batches, with sequence ids unique across tasks and both phases."""
    numbered_bins = enumerate(
        bins, start=(2 * TaskContext.get().partitionId() + phase) << 32
    )
    while chunk := list(islice(numbered_bins, max(_IDS_PER_BATCH // capacity, 1))):
        rows = []
        for sequence_id, (contents, merge_group) in chunk:
            offset = 0
            for piece in contents:
                rows.append((*piece, sequence_id, offset, merge_group))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_ARROW_SCHEMA)


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    open_windows: int = 256,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` within the document's
    ``doc_tokens``; ``ids`` as little-endian unsigned 32-bit integers; ``sequence_id``, which is
    unique but not consecutive; and ``offset`` within the sequence, contiguous from 0. Every token
    belongs to exactly one piece. The assignment of pieces to sequences depends on the input
    partitioning and is materialized once computed.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Duplicate rows and null ids are packed normally. Empty input returns no rows.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        merge_group = TaskContext.get().partitionId() // _TASKS_PER_MERGE
        bins = best_fit(
            _tokenize_and_split(batches, tokenizer, end_id, capacity),
            capacity,
            open_windows,
        )
        tagged_bins = (
            (contents, merge_group if is_open else None) for contents, is_open in bins
        )
        return _to_record_batches(tagged_bins, 0, capacity)

    def repack_open_bins(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        groups = (
            (Piece(*row[1:]) for row in group)
            for _, group in groupby(rows, itemgetter(0))
        )
        bins = chain.from_iterable(
            best_fit(pieces, capacity, open_windows * _TASKS_PER_MERGE)
            for pieces in groups
        )
        return _to_record_batches(
            ((contents, None) for contents, _ in bins), 1, capacity
        )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    packed = materialize(map_batches(texts, pack_partition, _PIECE_DDL), "packed")
    open_bin_pieces = (
        packed.filter(col("merge_group").isNotNull())
        .select("merge_group", *Piece._fields)
        .repartition("merge_group")
        .sortWithinPartitions("merge_group", desc("length"), "doc_id", "start")
    )
    repacked = materialize(
        map_batches(open_bin_pieces, repack_open_bins, _PIECE_DDL), "merged"
    )
    return (
        packed.filter(col("merge_group").isNull())
        .unionByName(repacked)
        .drop("merge_group")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``ids`` padded to ``capacity`` and the piece ``lengths`` for each ``sequence_id``.

    The lengths mark document boundaries for attention masking.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return pieces.groupBy("sequence_id").agg(
        rpad(token_ids, lit(capacity * ID_TYPE.itemsize), padding).alias("ids"),
        sorted_pieces["length"].alias("lengths"),
    )
