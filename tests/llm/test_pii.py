"""Test PII detection against reference regexes, brute-force decoding and held-out sentences.

All names, addresses and numbers are synthetic.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import queries
from gridlake.llm.crf import CONTEXT_RADIUS, TokenSequence, LinearChainCRF
from gridlake.llm.pii import (
    find_personal_data,
    redact_personal_data,
    starter_table,
    train_tagger,
)
from gridlake.llm.pii_examples import generate_synthetic_sentences
from gridlake.llm.pii_patterns import find_pattern_spans, passes_luhn
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- ()_aé1",
    "a@b.c",
    "1.2.",
    "256",
    "0255",
    "4111",
    "4111111111111111",
    "555-0134",
]


def find_reference_matches(text):
    def is_valid(kind, candidate):
        num_digits = len(re.sub("[^0-9]", "", candidate))
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return {
            "card": 16 <= num_digits <= 19 and passes_luhn(candidate),
            "phone": 8 <= num_digits <= 15,
        }.get(kind, True)

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(starter_table(spark))


def test_luhn_checksum():
    assert passes_luhn("4111 1111 1111 1111") and passes_luhn("79927398713")
    assert not passes_luhn("4111 1111 1111 1112")


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(find_reference_matches(text))


def test_repetitive_input_avoids_quadratic_backtracking():
    for unit in ("a", "1", "1 ", "a@", "+1", "@a."):
        assert len(find_pattern_spans(unit * 300_000)) == 0


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(2 * CONTEXT_RADIUS + 1, 5, 3)) + [0.3, 0, 0]
    crf = LinearChainCRF(weights, 2 * rng.normal(size=(3, 3)))
    symbols = np.pad(rng.integers(1, 5, 7), CONTEXT_RADIUS)
    sequence = TokenSequence(symbols, np.arange(5)[:, None], symbols == 0)
    paths = np.pad(
        list(product(range(3), repeat=7)), [(0, 0), (CONTEXT_RADIUS, CONTEXT_RADIUS)]
    )
    scores = crf.emissions(sequence)[np.arange(len(symbols)), paths].sum(axis=1)
    scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    assert crf.decode(sequence).tolist() == paths[scores.argmax()].tolist()


def test_exact_match_accuracy_on_held_out_sentences(tagger):
    texts, spans = zip(*generate_synthetic_sentences(60, seed=11), strict=True)
    assert (
        np.mean([a == b for a, b in zip(tagger.tag(list(texts)), spans, strict=True)])
        >= 0.97
    )


def test_redacts_pattern_and_tagger_spans_and_preserves_other_text(spark, tagger):
    cases = {
        "😀 write to a.b@mail.example from 10.0.0.7!": "😀 write to [EMAIL] from [IP]!",
        "Call (415) 555-0134 or write to jo at example dot org today": (
            "Call [PHONE] or write to [EMAIL] today"
        ),
        "so my name is Ada Quill and she lives at 12 Maple Street now": (
            "so my name is [NAME] and she lives at [ADDRESS] now"
        ),
        "cards 4111111111111111 4012888888881881 here": "cards [CARD] [CARD] here",
        f"{LONG_TEXT} +44 20 7946 0958": f"{LONG_TEXT} [PHONE]",
    }
    clean_rows = [
        *EDGE_CASE_ROWS,
        (9, "On 2024-05-01 version 1.2.3 of the Daily Town News cost $1,200.50."),
    ]
    documents = make_documents_df(spark, [*enumerate(cases), *clean_rows])
    redacted = redact_personal_data(documents, tagger)
    assert redacted.columns == documents.columns
    assert_rows_equal(
        redacted.select("doc_id", "text"), [*enumerate(cases.values()), *clean_rows]
    )


def test_pattern_detection_works_without_training_data(spark):
    untrained_tagger = train_tagger(starter_table(spark).limit(0))
    result = find_personal_data(
        make_documents_df(spark, [(1, "é a@b.c"), *EDGE_CASE_ROWS]), untrained_tagger
    )
    email = {"kind": "email", "start": 2, "end": 7, "by_pattern": True}
    assert_rows_equal(
        result, [(1, [email]), *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert find_personal_data(make_documents_df(spark, []), untrained_tagger).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = []
    for doc_id, text in collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        spans = find_reference_matches(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.personal_data_report(spark, sample_dir).drop("spans"), expected
    )
