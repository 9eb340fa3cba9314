"""Test benchmark decontamination against brute-force and SQL reference implementations."""

import hashlib
import re
from importlib.resources import files

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import queries
from gridlake.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from gridlake.llm.wu_manber import WuManber
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    random_words,
)

QUESTION = random_words(14, "question")
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[2:12])),
    (9, "Short, ITEM!"),
    (3, " ".join(LONG_TEXT.split()[-10:])),
    (4, "x"),
    (5, "?!"),
    (6, None),
    (None, "item without an id"),
]
ROWS = [
    (1, f"{prose(20, 1)} {' -- '.join(QUESTION)}. {prose(5, 2)}"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:])),
    (4, "short item SHORT_item; shortitem, a short items"),
    (5, "An item without an ID."),
    *EDGE_CASE_ROWS,
]


def extract_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(doc_id, text):
    doc_words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = extract_words(item_text)
        size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(doc_words) if size else 0):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.fixture
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        2
    )


two_letter_bytes = st.text("ab", min_size=1, max_size=80).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.lists(two_letter_bytes, max_size=8, unique=True),
    st.lists(st.integers(0, 9), max_size=30),
)
def test_wu_manber_finds_all_occurrences(patterns, indices):
    text = b"".join([*patterns, *[b"a", b"bc"] * 5][i] for i in indices)
    expected = [
        (pos, p)
        for pos in range(len(text))
        for p in patterns
        if text.startswith(p, pos)
    ]
    assert sorted(WuManber(patterns).find(text)) == sorted(expected)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 1600], ids=["one block", "three blocks"]
)
def test_contamination_matches_brute_force_search(spark, benchmark_items, block_bytes):
    documents = make_documents_df(spark, ROWS)
    expected = {row: brute_force_search(*row) for row in ROWS}
    assert_rows_equal(
        find_contamination(documents, benchmark_items, block_bytes=block_bytes),
        expected.values(),
    )
    clean = drop_contaminated(documents, benchmark_items, block_bytes=block_bytes)
    assert clean.columns == documents.columns
    assert_rows_equal(
        clean.select("doc_id", "text"), [row for row in ROWS if not expected[row][2]]
    )


def test_handles_empty_tables(spark, benchmark_items):
    assert find_contamination(make_documents_df(spark, []), benchmark_items).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, ROWS), benchmark_items.limit(0)
    ).count() == len(ROWS)


def test_report_matches_reference_sql(spark, sample_dir):
    query = (files("gridlake.llm") / "sql" / "contamination_report.sql").read_text()
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = collect_rows(conn.sql(query).to_arrow_table())
    assert any(row[4] != hashlib.sha256().hexdigest() for row in expected)
    assert_rows_equal(queries.contamination_report(spark, sample_dir), expected)
