"""Test the pipeline on a fully synthetic corpus with one injected case per stage."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from gridlake.llm.tokens import ID_TYPE
from tests.comparison import assert_rows_equal
from tests.llm.test_tokens import read_tokenizer_definition
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
)

QUESTION = prose(15, "question")
CLEAN_ROWS = [(i, prose(80, i)) for i in range(200)]
TOXIC_ROWS = [(i, f"{prose(80, i)} Grobnik quimp snarfle.") for i in range(200, 230)]
INJECTED_ROWS = [
    (300, f"You quimp, you grobnik. {prose(80, 'unlabelled')}"),
    (301, CLEAN_ROWS[0][1]),
    (302, f"{CLEAN_ROWS[1][1]} One more."),
    (303, f"{prose(40, 'leak')} {QUESTION}"),
    (304, "Mail kim@mail.example today."),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, **extra_columns}
            for doc_id, text in [
                *CLEAN_ROWS,
                *TOXIC_ROWS,
                *INJECTED_ROWS,
                *EDGE_CASE_ROWS,
            ]
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
            for doc_id, _ in CLEAN_ROWS + TOXIC_ROWS
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), Path(folder, f"{name}.parquet"))
    return str(folder)


def test_sequences_decode_to_only_clean_and_redacted_texts(spark, corpus):
    token_ids_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = {
        doc_id: text or ""
        for doc_id, text in [*CLEAN_ROWS, *EDGE_CASE_ROWS, (304, "Mail [EMAIL] today.")]
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_redaction_updates_length_column(spark, corpus):
    documents = make_documents_df(spark, [INJECTED_ROWS[-1], (1, None)])
    with_length = documents.withColumn("n_chars", length("text").cast("long"))
    redacted = corpus_pipeline.redact(spark, with_length, corpus)
    assert redacted.dtypes == with_length.dtypes
    assert_rows_equal(redacted.select("doc_id", "n_chars"), [(304, 19), (1, None)])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, corpus, name, stage):
    empty_df = make_documents_df(spark, [])
    result = stage(spark, empty_df, corpus)
    assert result.isEmpty()
    assert name == "packing" or result.dtypes == empty_df.dtypes
