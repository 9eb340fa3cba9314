"""Test license classification on held-out paragraphs and notice detection in documents."""

import numpy as np
import pyarrow as pa
import pytest

from gridlake.llm.license_notices import UNKNOWN, generate_synthetic_paragraphs
from gridlake.llm.licenses import (
    scan_licenses,
    build_synthetic_training_data,
    train_license_model,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, prose

WRAPPED_HEADER = """\
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation.
"""


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(build_synthetic_training_data(spark))


def test_model_is_accurate_and_calibrated_on_held_out_paragraphs(model):
    held_out = sorted(
        set(generate_synthetic_paragraphs(100, seed=1))
        - set(generate_synthetic_paragraphs())
    )
    predictions = model(pa.array([text for text, _ in held_out])).to_pylist()
    predicted_families = [
        notices[0]["family"] if notices else UNKNOWN for notices in predictions
    ]
    is_correct = np.array(predicted_families) == [family for _, family in held_out]
    assert is_correct.mean() >= 0.95
    probabilities = [notices[0]["probability"] for notices in predictions if notices]
    assert np.mean(probabilities) == pytest.approx(
        is_correct[np.array(predicted_families) != UNKNOWN].mean(), abs=0.03
    )


def test_detects_notices_and_ignores_mentions(spark, model):
    cases = {
        f"{prose(50, 1)}\nLicensed under CC BY-NC 4.0.\n{prose(50, 2)}": ["CC-BY-NC"],
        "Photo licensed under CC BY 2.0 by someone.": ["CC-BY"],
        "© 2020 Someone. ALL RIGHTS RESERVED.\r\nThe code is released under the MIT license.": [
            "MIT",
            "proprietary",
        ],
        WRAPPED_HEADER: ["LGPL"],
        "People argue a lot about the GNU General Public License.": [],
        "You need a license to fish under the bridge.": [],
    }
    result = scan_licenses(make_documents_df(spark, enumerate(cases)), model)
    assert_rows_equal(result.select("doc_id", "families"), enumerate(cases.values()))


def test_locates_notice_at_end_of_long_text(spark, model):
    text = f"{LONG_TEXT}\nLicensed under the Apache License, Version 2.0."
    [row] = scan_licenses(make_documents_df(spark, [(1, text)]), model).collect()
    [notice] = row.notices
    assert row.family == "Apache"
    assert text[notice.start : notice.end] == notice.template


def test_handles_edge_cases_and_empty_tables(spark, model):
    untrained_model = train_license_model(build_synthetic_training_data(spark).limit(0))
    for license_model in (model, untrained_model):
        expected = [(doc_id, UNKNOWN, [], []) for doc_id, _ in EDGE_CASE_ROWS]
        assert_rows_equal(
            scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS), license_model),
            expected,
        )
    assert scan_licenses(make_documents_df(spark, []), model).isEmpty()
