"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Documents and benchmark items are normalized to ASCII-lowercased words separated by single spaces,
so matching ignores case and punctuation. The search patterns are the items' word n-grams. They are
broadcast in blocks of bounded size, and the documents are scanned once per block without a shuffle.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    xxhash64,
)

from gridlake.llm.arrays import list_array, counts_to_row_indices, struct_array
from gridlake.llm.batches import apply_text_udf, sanitize_text
from gridlake.llm.words import SPLIT_ON_PUNCTUATION, SPACE, concatenate
from gridlake.llm.wu_manber import WuManber
from gridlake.operators.reduce import union_all
from gridlake.storage import IterationState, materialize

# Approximate per-task memory budget for one block of n-grams.
BLOCK_BYTES = 64 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTES_PER_NGRAM = 400


class _NgramScanner:
    """Searches texts for benchmark n-grams, given as ``(ngram, item_id)`` pairs."""

    def __init__(self, ngrams: Iterable[tuple[str, str | None]]):
        self._items = defaultdict(list)
        for ngram, item_id in ngrams:
            self._items[f" {ngram} ".encode()].append(item_id)
        self._search = WuManber(self._items)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        # End each text with a zero-byte sentinel word. No pattern contains it, so matches cannot
        # span texts.
        data, text_offsets = concatenate(texts, "   ")
        normalized = np.frombuffer(
            b" " + data.translate(SPLIT_ON_PUNCTUATION), np.uint8
        ).copy()
        normalized[text_offsets[1:] - 1] = 0
        in_word = normalized != SPACE
        stream = normalized[in_word | np.append(True, in_word[:-1])]
        spaces = np.flatnonzero(stream == SPACE)
        word_offsets = np.append(
            0, np.searchsorted(spaces, np.flatnonzero(stream == 0))
        )

        is_hit = np.zeros(len(spaces), bool)
        matches_by_row = defaultdict(set)
        for start, ngram in self._search.find(stream.tobytes()):
            first_word = spaces.searchsorted(start)
            is_hit[first_word : first_word + ngram.count(b" ") - 1] = True
            matches_by_row[word_offsets.searchsorted(first_word, "right") - 1].add(
                ngram
            )
        items = [[] for _ in range(len(texts))]
        for row, matches in matches_by_row.items():
            items[row] = list(
                {item for ngram in matches for item in self._items[ngram]} - {None}
            )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, word_offsets)
        return struct_array(
            n_words=np.diff(word_offsets) - 1,
            hit_words=list_array(
                hits - word_offsets[counts_to_row_indices(np.diff(hit_offsets))],
                hit_offsets,
            ),
            items=pa.array(items, pa.list_(pa.string())),
        )


def _extract_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    lowercased = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items_df = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda pos: array_join(F.slice("words", pos, ngram_size), " ")
    )
    ngrams_df = items_df.select(explode(ngrams).alias("window"), "item_id")
    return ngrams_df.filter(col("window") != "").distinct()


def _build_scan_columns(
    benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator[Column]:
    """Return one expression per n-gram block that scans ``text``. There is always at least one."""
    if ngram_size < 1:
        raise ValueError("a window needs a word")
    ngrams_df = materialize(_extract_ngrams(benchmark, ngram_size), "windows")
    total_bytes = (
        ngrams_df.agg(F.sum(octet_length("window") + _BYTES_PER_NGRAM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def build_scan_column(block: int) -> Column:
        df = ngrams_df.filter(
            pmod(xxhash64("window", "item_id"), lit(n_blocks)) == block
        )
        scanner = benchmark.sparkSession.sparkContext.broadcast(
            _NgramScanner(df.collect())
        )
        schema = "n_words long, hit_words array<long>, items array<string>"
        return apply_text_udf(lambda texts: scanner.value(texts), schema)

    return map(build_scan_column, range(n_blocks))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``items`` for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``hit_words`` lists the zero-based
    indices of the words covered by any n-gram match. ``items`` lists the ids of the matched items,
    sorted as strings. An item with fewer than ``ngram_size`` words is treated as a single n-gram.

    On either side, null texts and texts without words never match, and long texts are not
    truncated. An item with a null id produces hits but is omitted from ``items``. Rows are
    deduplicated on id and text, with nulls treated as equal. An empty benchmark produces no hits,
    and empty ``documents`` produce no rows.
    """

    def scan_block(scan_col: Column) -> DataFrame:
        scanned_df = documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), scan_col.alias("found")
        )
        return materialize(scanned_df.select("doc_id", "text_hash", "found.*"), "hits")

    def union_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    return (
        union_all(
            map(scan_block, _build_scan_columns(benchmark, ngram_size, block_bytes))
        )
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(union_arrays("hit_words"), union_arrays("items"))
        .drop("text_hash")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hits, keeping all columns.

    Duplicate rows are preserved, and the documents are not shuffled.
    """
    state = IterationState("clean")
    for block, scan_col in enumerate(
        _build_scan_columns(benchmark, ngram_size, block_bytes)
    ):
        # Materialize the remaining rows between blocks so a task holds only one block at a time.
        documents = state.store(documents) if block else documents
        documents = documents.filter(size(scan_col["hit_words"]) == 0)
    return documents
