"""Tables with many small files, written and scanned directly by tasks on a mounted file system."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, nullif, when

from gridlake.plans.resume import build_completion_report, resume_build
from gridlake.sinks import mounted, partitioned
from gridlake.sinks.lake import Lake
from gridlake.sinks.partitioned import PartitionedTable
from gridlake.streaming import stream_position_tables
from tests.builders import make_frame, make_game, make_play
from tests.comparison import assert_rows_equal, collect_rows
from tests.faults import get_file_mtimes
from tests.small_season import TABLE_ROW_COUNTS

SCHEMA = {"id": "bigint", "team": "string", "game_id": "bigint", "note": "string"}
# Synthetic partition values that need escaping in directory names or could be misparsed.
TEAMS = ["AAA", "A/B é%", "a=b+c%2F", "007", "_x", "", None]


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, ["team", "game_id"], ["id"]
    )


@pytest.fixture
def rows(spark):
    return spark.range(140).select(
        "id",
        lit(TEAMS)[(col("id") % len(TEAMS)).cast("int")].alias("team"),
        nullif(col("id") % 2, lit(0)).alias("game_id"),
        when(col("id") % 3 > 0, "noted").alias("note"),
    )


def test_mounted_writer_matches_spark_writer_without_checksum_files(
    table, rows, tmp_path, monkeypatch
):
    table = replace(table, max_rows_per_file=4)
    spark_table = replace(table, path=str(tmp_path / "other"))
    table.overwrite(rows)
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "mounted_path", lambda spark, path: None)
        spark_table.overwrite(rows)
        expected = collect_rows(spark_table.scan())
        sizes = collect_rows(spark_table.file_sizes().drop("file_path"))
    assert len(expected) == 140
    for actual_df in (table.read(), table.scan(), spark_table.scan()):
        assert actual_df.dtypes == rows.dtypes
        assert_rows_equal(actual_df, expected)
    assert_rows_equal(table.file_sizes().drop("file_path"), sizes)
    partition_dirs = [
        sorted(path.parent for path in get_file_mtimes(tbl.path))
        for tbl in (table, spark_table)
    ]
    assert partition_dirs[0] == partition_dirs[1]
    assert not list((tmp_path / "a table").rglob(".part-*"))


def test_file_can_span_batches_and_row_groups(spark, table, monkeypatch):
    monkeypatch.setattr(mounted, "_ROW_GROUP_ROWS", 100)
    df = spark.range(45_000).selectExpr(
        "id", "'AAA' AS team", "1L AS game_id", "'' AS note"
    )
    table = replace(table, max_rows_per_file=25_000)
    table.overwrite(df)
    assert_rows_equal(table.file_sizes().select("rows"), [(25_000,), (20_000,)])
    assert_rows_equal(
        table.scan().agg(F.count("*"), count_distinct("id")), [(45_000, 45_000)]
    )


@pytest.mark.parametrize(("size", "has_dictionary"), [(5, False), (500, True)])
def test_only_larger_files_use_dictionary_encoding(spark, table, size, has_dictionary):
    df = spark.range(size).selectExpr(
        "id", "'AAA' AS team", "1L AS game_id", "'a' AS note"
    )
    replace(table, max_rows_per_file=size).overwrite(df)
    [path] = get_file_mtimes(table.path)
    note_metadata = pq.read_metadata(f"{table.path}/{path}").row_group(0).column(1)
    assert (
        note_metadata.has_dictionary_page == has_dictionary
        and note_metadata.is_stats_set
    )
    for actual_df in (table.read(), table.scan()):
        assert_rows_equal(actual_df, collect_rows(df))


def test_partition_overwrite_handles_more_equal_or_fewer_files(spark, table):
    def make_games_df(note, row_counts):
        records = [
            (n, "AAA", game_id, note)
            for game_id, count in row_counts.items()
            for n in range(count)
        ]
        return spark.createDataFrame(records, list(SCHEMA))

    table = replace(table, max_rows_per_file=2)
    table.overwrite(make_games_df("old", {1: 1, 2: 1, 3: 5, 4: 1}))
    new_df = make_games_df("new", {1: 3, 2: 2, 3: 1, 5: 1})
    table.overwrite_partitions(new_df)
    assert_rows_equal(
        table.read(), collect_rows(new_df) + collect_rows(make_games_df("old", {4: 1}))
    )
    assert len(get_file_mtimes(table.path)) == 6


def test_streamed_tables_are_read_without_driver_file_index(spark, season_of):
    data_dir = season_of(
        tracking=[make_frame(1, position="QB")],
        games=[make_game()],
        plays=[make_play()],
    )
    result_df = stream_position_tables(spark, data_dir)
    assert_rows_equal(
        result_df.select("table_name", "nfl_id", "team"), [("qb_stats", 1, "AAA")]
    )
    assert result_df.inputFiles() == []


def test_completion_report_is_built_without_driver_file_index(
    spark, small_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    resume_build(small_dir, lake)
    report_df = build_completion_report(lake)
    assert_rows_equal(
        report_df.select("table_name", "row_count"), TABLE_ROW_COUNTS.items()
    )
    assert report_df.inputFiles() == []
