"""Test recovery from task failures and interrupted runs, using synthetic text and faults."""

from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col
from tokenizers import Tokenizer

import corpus_pipeline
from gridlake.llm import near_duplicates, packing, token_store
from gridlake.llm.runs import STAGE_INPUTS, run_stages
from tests.comparison import assert_rows_equal
from tests.llm.test_tokens import read_tokenizer_definition
from tests.llm.texts import make_documents_df, prose

ROWS = [(doc_id, prose(5 + doc_id % 90, doc_id)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def ids_by_document():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return {
        doc_id: b"".join(
            token_id.to_bytes(4, "little")
            for token_id in [*tokenizer.encode(text).ids, 0]
        )
        for doc_id, text in ROWS
    }


@pytest.fixture
def lose_tasks_in(monkeypatch, tmp_path_factory):
    """Patch a generator to fail halfway through the first attempt of each task that has output."""
    failure_marker_dir = tmp_path_factory.mktemp("losses")

    def inject_failure(module, name):
        original_generator = getattr(module, name)

        def failing_generator(*args):
            items = list(original_generator(*args))
            task_context = TaskContext.get()
            yield from items[: len(items) // 2]
            if items and task_context.attemptNumber() == 0:
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("the executor is gone")
            yield from items[len(items) // 2 :]

        monkeypatch.setattr(module, name, failing_generator)

    yield inject_failure
    assert any(failure_marker_dir.iterdir())


def test_shards_from_failed_tasks_are_ignored(
    spark, lose_tasks_in, ids_by_document, tmp_path
):
    lose_tasks_in(token_store, "_encoded")
    token_store.write_token_store(
        make_documents_df(spark, ROWS), str(tmp_path), shard_bytes=500
    )
    catalog_shard_count = pq.read_table(tmp_path / token_store.CATALOG_FILE).num_rows
    assert len(list(tmp_path.glob("part-*.ids"))) > catalog_shard_count

    start_offsets = accumulate(
        (len(ids) // 4 for ids in ids_by_document.values()), initial=0
    )
    stored_rows = (
        token_store.read_token_store(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, bytes(row.ids)) for row in stored_rows] == list(
        ids_by_document.items()
    )
    assert [row.start for row in stored_rows] == list(start_offsets)[:-1]


def test_packing_retries_do_not_drop_or_duplicate_tokens(
    spark, lose_tasks_in, ids_by_document
):
    lose_tasks_in(packing, "best_fit")
    pieces = packing.pack_documents(
        make_documents_df(spark, ROWS), 128, open_windows=4
    ).collect()
    packed_ids = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        packed_ids[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_ids == ids_by_document
    assert max(sequence_lengths.values()) == 128


def test_near_duplicate_retries_do_not_drop_edges(spark, lose_tasks_in):
    lose_tasks_in(near_duplicates, "_tile_links")
    rows = [(doc_id, f"{prose(80, doc_id % 20)} {doc_id}") for doc_id in range(200)]
    groups_df = near_duplicates.find_near_duplicate_groups(
        make_documents_df(spark, rows)
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(k, k % 20) for k, _ in rows]
    )


def write_corpus(corpus_dir, num_rows):
    for name in STAGE_INPUTS:
        pq.write_table(
            pa.table({"doc_id": range(num_rows)}), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def make_multiples_stage(divisor, calls, should_fail=False):
    def stage(spark, documents_df, corpus_dir):
        calls.append(divisor)
        filtered_df = documents_df.filter(col("doc_id") % divisor == 0)
        return (
            filtered_df.filter(assert_true(col("doc_id") == 0).isNull())
            if should_fail
            else filtered_df
        )

    return f"multiples_of_{divisor}", stage


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, 13)
    output_dir = str(tmp_path / "output")
    calls = []
    with pytest.raises(Exception, match="is not true"):
        run_stages(
            spark,
            [make_multiples_stage(2, calls), make_multiples_stage(3, calls, True)],
            corpus_dir,
            output_dir,
        )
    output_paths = run_stages(
        spark,
        [make_multiples_stage(2, calls), make_multiples_stage(3, calls)],
        corpus_dir,
        output_dir,
    )
    assert calls == [2, 3, 3]
    assert_rows_equal(
        spark.read.parquet(output_paths["multiples_of_3"]), [(0,), (6,), (12,)]
    )


def test_outputs_are_not_reused_when_inputs_or_stages_change(spark, tmp_path):
    def run_and_count_rows(*divisors):
        stages = [make_multiples_stage(divisor, []) for divisor in divisors]
        output_paths = run_stages(
            spark, stages, str(tmp_path), str(tmp_path / "output")
        )
        return spark.read.parquet(output_paths["multiples_of_3"]).count()

    write_corpus(tmp_path, 13)
    assert (run_and_count_rows(2, 3), run_and_count_rows(3)) == (3, 5)
    write_corpus(tmp_path, 31)
    assert run_and_count_rows(2, 3) == 6


def test_cli_reports_row_count_per_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_multiples_stage(2, []), make_multiples_stage(3, [])],
    )
    corpus_pipeline.main([write_corpus(tmp_path, 13), str(tmp_path / "output")])
    lines = [line.partition(" in ")[0] for line in capsys.readouterr().out.splitlines()]
    assert lines == ["multiples_of_2: 7 rows", "multiples_of_3: 3 rows"]
