"""Test fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridlake.llm.fingerprints import (
    OnePermutationHasher,
    fingerprint_documents,
    to_hex,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, prose


def compute_similarities(spark, hasher, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints = (hasher.fingerprint(col(name)) for name in "ab")
    return np.array(
        [row[0] for row in df.select(hasher.likeness(*fingerprints)).collect()]
    )


@pytest.mark.parametrize(
    "scheme",
    [OnePermutationHasher(), OnePermutationHasher(bits=1)],
    ids=["8 bits", "1 bit"],
)
def test_similarity_is_unbiased_regardless_of_empty_bins(spark, scheme):
    def make_text(seed, start, num_shingles):
        return " ".join(f"{seed}-{i}" for i in range(start, start + num_shingles + 4))

    cases = [(2, 1), (10, 2), (100, 50), (1000, 250), (100, 100)]
    pairs = [
        (make_text(k, 0, size), make_text(k, shift, size))
        for size, shift in cases
        for k in range(60)
    ]
    estimates = compute_similarities(spark, scheme, pairs).reshape(len(cases), -1)
    exact = [(size - shift) / (size + shift) for size, shift in cases]
    assert estimates.mean(axis=1) == pytest.approx(exact, abs=0.035)
    assert estimates.std(axis=1).max() < 0.09


def test_long_text_is_not_truncated(spark):
    modified_text = LONG_TEXT[: len(LONG_TEXT) // 2] + prose(60_000, "ending")
    assert compute_similarities(
        spark, OnePermutationHasher(), [(LONG_TEXT, modified_text)]
    ) == pytest.approx([1 / 3], abs=0.1)


def test_fingerprints_edge_cases_without_python_udfs(spark):
    documents = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, " X\n")])
    result = fingerprint_documents(documents).select(
        "doc_id", to_hex(col("fingerprint"))
    )
    rows = result.collect()
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and {
        len(digest) for digest in fingerprints.values()
    } == {512}
    assert (
        fingerprints[901]
        == fingerprints[902]
        == fingerprints[903]
        != fingerprints[904]
        == fingerprints[1]
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()


def test_rejects_invalid_settings():
    for settings in ({"bins": 100}, {"bits": 3}, {"bins": 4, "bits": 1}):
        with pytest.raises(ValueError):
            OnePermutationHasher(**settings)
