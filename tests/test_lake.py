"""Tests for publishing, refreshing and resuming a lake, verified against its output files."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, rand, when
from gridlake.plans.archive import archive_frames
from gridlake.plans.current_roster import current_roster_table, merge_delivery
from gridlake.plans.quality import QualityError, enforce_quality, build_quality_report
from gridlake.plans.refresh import refresh
from gridlake.plans.staging import stage_lake
from gridlake.sinks import partitioned
from gridlake.sinks.lake import Lake, IncompleteTableError
from gridlake.sources.season import read_season, with_side
from gridlake.specs import with_shared_ctes
from tests.builders import (
    KICKOFF,
    make_arrow_table,
    after_kickoff,
    make_frame,
    make_game,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import get_file_mtimes
from tests.small_season import FIRST_GAME, SECOND_GAME_ID, tables

LATER_TIMESTAMP = KICKOFF + timedelta(days=40)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture(scope="module")
def staged(spark, small_dir):
    return stage_lake(read_season(spark, small_dir))


def test_overwrite_removes_stale_partitions_and_accepts_empty_input(staged, lake):
    qb_stats_df = staged["qb_stats"]
    lake.write("qb_stats", qb_stats_df)
    lake.write("qb_stats", qb_stats_df.filter(col("game_id") == SECOND_GAME_ID))
    assert not list(Path(lake.root).rglob(f"game_id={FIRST_GAME}"))
    lake.write("qb_stats", qb_stats_df.limit(0))
    assert lake.read("qb_stats").dtypes == qb_stats_df.dtypes
    assert lake.read("qb_stats").isEmpty()


def test_each_quality_check_detects_invalid_data(staged):
    invalid_columns = {
        "height": lit("6-2"),
        "birth_date": lit("1/2/1990"),
        "height_lost": lit(True),
    }
    invalid_tables = {
        "roster": staged["roster"]
        .withColumns(invalid_columns)
        .withColumn("nfl_id", lit(1)),
        "qb_stats": staged["qb_stats"].unionByName(staged["qb_stats"]),
        "te_stats": staged["te_stats"].limit(0),
    }
    with pytest.raises(QualityError) as exc_info:
        enforce_quality(build_quality_report(invalid_tables))
    assert exc_info.value.failures == {
        ("roster", "height_format"): 7,
        ("roster", "birth_date_format"): 7,
        ("roster", "height_lost"): 7,
        ("roster", "birth_date_lost"): 1,
        ("roster", "unique_key"): 6,
        ("qb_stats", "unique_key"): 9,
        ("te_stats", "non_empty"): 1,
    }


@pytest.mark.parametrize("rows_per_file", [None, 0, 11])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch, rows_per_file
):
    monkeypatch.setattr(partitioned, "ROWS_PER_TASK", 30)
    df = spark.range(300).withColumn(
        "team", when(col("id") < 25, "cold").otherwise("hot")
    )
    table = partitioned.PartitionedTable(
        spark, str(tmp_path), dict(df.dtypes), ["team"], ["id"], rows_per_file
    )
    table.overwrite(df)
    assert_rows_equal(table.read(), collect_rows(df))
    task_ids = {
        path.name.split("-")[1] for path in get_file_mtimes(tmp_path, "team=hot/*")
    }
    assert len(task_ids) > 1
    if rows_per_file:
        expected = [("cold", 11), ("cold", 11), ("cold", 3)] + [("hot", 11)] * 25
        assert_rows_equal(table.file_sizes().select("team", "rows"), expected)


def test_refresh_requires_scope_and_complete_tables(spark, small_dir, lake):
    with pytest.raises(ValueError, match="cutoff or game ids"):
        refresh(read_season(spark, small_dir), lake)
    with pytest.raises(IncompleteTableError):
        refresh(read_season(spark, small_dir), lake, game_ids=[FIRST_GAME])


def test_archive_deduplicates_frames_and_is_idempotent(spark, odd_dir, lake):
    archive_frames(read_season(spark, odd_dir), lake)
    archive_df = archive_frames(read_season(spark, odd_dir), lake)
    expected_sql = with_shared_ctes(
        f"SELECT DISTINCT {', '.join(archive_df.columns)} FROM scheduled_frames"
    )
    assert_matches_sql(archive_df, odd_dir, expected_sql)
    assert all(
        path.parent.name.startswith("week=") for path in get_file_mtimes(lake.root)
    )


def test_roster_merge_ignores_stale_frames_and_is_atomic(spark, tmp_path):
    table = current_roster_table(spark, str(tmp_path))
    games_df = spark.createDataFrame(make_arrow_table("games", [make_game()]))
    september = date(2023, 9, 1)
    october = date(2023, 10, 1)

    def make_batch(*rows):
        return with_side(spark.createDataFrame(make_arrow_table("tracking", rows)))

    traded_df = make_batch(make_frame(1, 9, team="away", frame_time=after_kickoff(900)))
    merge_delivery(table, traded_df, games_df, september)
    merge_delivery(table, make_batch(make_frame(1), make_frame(2)), games_df, october)
    merge_delivery(table, traded_df, games_df, october)
    failing_expr = when(rand() < 2, raise_error("executor lost")).otherwise(1)
    with pytest.raises(PySparkException):
        merge_delivery(
            table,
            traded_df.repartition(1).withColumn("frame_id", failing_expr),
            games_df,
            october,
        )

    assert_rows_equal(
        table.latest().select("nfl_id", "team", "inserted_month", "updated_month"),
        [(1, "BBB", september, september), (2, "AAA", october, october)],
    )
