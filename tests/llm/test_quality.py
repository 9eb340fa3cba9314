"""Tests for quality feature extraction and additive model accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from gridlake.llm import queries
from gridlake.llm.additive_model import fit_additive_model
from gridlake.llm.corpus import bounded_sample, read_table
from gridlake.llm.quality import (
    FEATURE_NAMES,
    extract_features,
    score_quality,
    train_quality_model,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose


def test_features_match_hand_computed_values():
    empty_features, features, _ = extract_features(
        pa.array(["", "Go go #1\nok.\nok.", "ok."])
    )
    assert not empty_features.any()
    expected = {
        "upper_case": 1 / 16,
        "digits": 1 / 16,
        "symbols": 1 / 16,
        "words": 5,
        "word_length": 12 / 5,
        "distinct_words": 3 / 5,
        "commonest_word": 2 / 5,
        "doubled_words": 2 / 5,
        "distinct_trigrams": 1,
        "distinct_lines": 2 / 3,
        "closed_lines": 2 / 3,
    }
    assert {
        name: features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_pairwise_term_learns_interaction_missed_by_main_effects():
    features = np.random.default_rng(2).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model):
        return ((model.predict(features[4000:]) >= 0.5) == labels[4000:]).mean()

    pairwise, baseline = (
        fit_additive_model(features[:4000], labels[:4000], num_pairs)
        for num_pairs in (1, 0)
    )
    assert list(pairwise.tables)[-1] == (1, 3)
    assert accuracy(baseline) < 0.6 and accuracy(pairwise) > 0.95


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        *((k, prose(20 + k, k) if k % 2 else "buy " * (20 + k)) for k in range(100)),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((k, k % 2) for k in range(80)),
        (1, 1),
        (901, 0),
        (908, 1),
        (902, None),
        (None, 1),
    ]
    documents_df = make_documents_df(spark, rows)
    model = train_quality_model(
        documents_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored_rows = score_quality(documents_df, model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[k]) for k in range(80, 100)] == [0, 1] * 10
    assert scores[901] == scores[902]


def test_training_and_scoring_handle_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_quality(empty_df, model).isEmpty()
    assert_rows_equal(
        score_quality(make_documents_df(spark, [(1, "text")]), model), [(1, 0.5)]
    )


def test_samples_are_bounded_distinct_and_independent_of_row_order(spark):
    df = spark.range(20_000).selectExpr("greatest(id, 15000) AS id")
    sample = collect_rows(bounded_sample(df, 300))
    assert len(set(sample)) == 300
    assert_rows_equal(bounded_sample(df.repartition(5), 300), sample)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.quality_report(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scored_pdf.predicted == scored_pdf.quality).groupby(
        scored_pdf.quality
    ).mean().min() >= 0.95
