"""Test segment search against brute force and the toxicity model on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm import queries
from gridlake.llm.corpus import read_table
from gridlake.llm.segments import ExtremeValues, maximal_segments
from gridlake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, random_words

# Nonsense words used as synthetic insults.
INSULTS = ["grobnik", "snarfle", "blöderich", "quimp"]
COPIED_TEXT = " ".join(random_words(100, "copied"))


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = offset + start, offset + end - 1, sum(scores[start:end])
    return [
        *brute_force_segments(scores[:start], offset),
        best_segment,
        *brute_force_segments(scores[end:], offset + end),
    ]


def segments_from_scores(scores):
    prefix_sums = np.cumsum(scores).tolist()
    return maximal_segments(
        (i, prefix_sums[i] - score, prefix_sums[i])
        for i, score in enumerate(scores)
        if score > 0
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert segments_from_scores(scores) == brute_force_segments(scores)


def test_p_values_are_calibrated_on_random_sequences():
    rng = np.random.default_rng(1)
    sequences = np.where(
        rng.random((1500, 400)) < 0.01, rng.exponential(2, (1500, 400)), -0.3
    )
    segment_scores = [
        [score for *_, score in segments_from_scores(scores.tolist())]
        for scores in sequences
    ]
    distribution = ExtremeValues.fit(
        sequences.size, sum(map(len, segment_scores)), sum(map(sum, segment_scores))
    )
    p_values = np.exp(
        -distribution.surprise(
            np.array([max(scores, default=0) for scores in segment_scores]),
            np.array(400),
        )
    )
    assert (p_values < 0.05).mean() == pytest.approx(0.05, abs=0.025)


@pytest.fixture(scope="module")
def model(spark):
    def generate_text(doc_id):
        words = random_words(100, doc_id)
        rng = random.Random(doc_id)
        for _ in range(4 if doc_id % 8 == 0 else 0):
            words.insert(rng.randrange(100), rng.choice(INSULTS))
        return " ".join(words)

    near_duplicates = [
        (k, f"{COPIED_TEXT} quimp grobnik {k}") for k in range(1000, 1200)
    ]
    labels = [
        (k, int(k % 8 == 0 or k >= 1000)) for k in (*range(400), *range(1000, 1200))
    ]
    labels += [(8, 1), (901, 0), (902, None), (None, 1)]
    documents_df = make_documents_df(
        spark,
        [
            *((k, generate_text(k)) for k in range(400)),
            *near_duplicates,
            *EDGE_CASE_ROWS,
        ],
    )
    return train_toxicity_model(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_benign_words_from_heavily_duplicated_toxic_text_score_low(spark, model):
    assert (
        score_toxicity(make_documents_df(spark, [(1, COPIED_TEXT)]), model)
        .first()
        .score
        < 0.1
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    toxic_passage = "BLÖDERICH, quimp ka grobnik lo snarfle quimp"
    text = f"😀 {toxic_passage} {LONG_TEXT} {toxic_passage}!"
    [result] = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert result.score >= THRESHOLD
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        toxic_passage,
        toxic_passage,
    ]


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    documents_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, " ".join(INSULTS))])
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_drops_no_rows(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = train_toxicity_model(
        documents_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert drop_toxic(documents_df, untrained_model).count() == len(EDGE_CASE_ROWS)


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.toxicity_report(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert scored_pdf.toxic[scored_pdf.predicted == 1].mean() >= 0.95
    assert scored_pdf.predicted[scored_pdf.toxic == 1].mean() >= 0.85
