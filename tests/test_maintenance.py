"""Tests for lake maintenance: crash recovery, incremental loads, compaction and change sets."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when
from gridlake.plans.changes import apply_changes, export_changes
from gridlake.plans.conversion import STORE_REQUIRED_COLUMNS, SourceStore
from gridlake.plans.staging import stage_lake
from gridlake.profiling import profile_columns
from gridlake.sinks.lake import Lake, IncompleteTableError
from gridlake.sinks.partitioned import PartitionedTable
from gridlake.sinks.updates import UpdateLog
from gridlake.sinks.versions import VersionedTable
from gridlake.sources.ingest import Dialect
from gridlake.sources.landing import LandingFolder
from gridlake.sources.season import read_season
from tests import odd_season
from tests.builders import KICKOFF, make_frame, make_game, make_play, write_files
from tests.comparison import assert_rows_equal, collect_rows
from tests.faults import crash_after
from tests.small_season import FIRST_GAME, SECOND_GAME_ID


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture(scope="module")
def staged(spark, small_dir):
    return stage_lake(read_season(spark, small_dir))


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (UpdateLog, "_keep"),
        (VersionedTable, "commit_next"),
        (PartitionedTable, "overwrite_partitions"),
        (PartitionedTable, "empty_partitions"),
        (UpdateLog, "_settle"),
    ],
)
def test_crash_never_exposes_partial_update(staged, lake, monkeypatch, owner, step):
    old_df = staged["te_stats"]
    new_df = old_df.withColumn(
        "team", when(col("game_id") == FIRST_GAME, "").otherwise(col("team"))
    )

    def update_game(game_id):
        scope_df = old_df.select("game_id").filter(col("game_id") == game_id)
        lake.replace_partitions({"te_stats": new_df}, {"te_stats": scope_df})

    lake.write("te_stats", old_df)
    crash_after(monkeypatch, owner, step)
    with pytest.raises(ConnectionError):
        update_game(FIRST_GAME)
    if step in ("_keep", "_settle"):
        assert_rows_equal(
            lake.read("te_stats"), collect_rows(old_df if step == "_keep" else new_df)
        )
    else:
        with pytest.raises(IncompleteTableError):
            lake.read("te_stats")
    update_game(SECOND_GAME_ID)
    assert_rows_equal(
        lake.read("te_stats"), collect_rows(old_df if step == "_keep" else new_df)
    )


def test_replace_partitions_avoids_full_table_listing(staged, lake, monkeypatch):
    df = staged["te_stats"]
    lake.write("te_stats", df)
    with monkeypatch.context() as patch:
        patch.delattr(PartitionedTable, "read")
        lake.replace_partitions(
            {"te_stats": df.limit(0)}, {"te_stats": df.select("game_id")}
        )
    assert lake.read("te_stats").isEmpty()


def test_source_store_loads_incrementally_and_enforces_constraints(spark, tmp_path):
    header = "gameId,playId,frameId,frameTime\n"
    frame_time = "2023-09-10T17:00:00Z"
    files = {
        "week1.csv": f"{header}1,1,1,{frame_time}\n1,1,2,NA\n",
        "cut/Basic_Stats.json": odd_season.FILES["cut/Basic_Stats.json"],
        "a/Basic_Stats.json": '{"Player_Id": "json/1"}',
        "b/Basic_Stats.csv": "Player_Id\ncsv/2\ncsv/2\n",
    }
    landing = LandingFolder(spark, write_files(tmp_path / "raw", files))
    store = SourceStore(spark, str(tmp_path / "tables"), STORE_REQUIRED_COLUMNS)
    dialect = Dialect(True, True)
    store.take(landing, dialect)
    next_week = KICKOFF + timedelta(days=7)
    write_files(
        tmp_path / "raw",
        {"week2.csv": f"{header.upper()}1,1,1,{frame_time}\n2,1,1,{frame_time}\n"},
    )
    store.take(landing, dialect, next_week)

    season = read_season(spark, store.folder)
    assert_rows_equal(
        season.tracking.select("game_id", "delivered_at"),
        [(1, KICKOFF), (2, next_week)],
    )
    assert_rows_equal(
        season.bios.select("player_id"), [("json/1",), ("csv/2",), ("csv/2",)]
    )
    rejected_df = store.rejected().select("table_name", "record")
    assert_rows_equal(
        rejected_df, [("tracking", '{"game_id":1,"play_id":1,"frame_id":2}')]
    )
    assert not profile_columns(spark, store.folder).isEmpty()


def test_applying_change_sets_reproduces_new_tables(spark, season_of, tmp_path):
    shared_tables = {
        "games": [make_game()],
        "plays": [make_play()],
        "players": [{"nfl_id": 2}],
    }
    initial_frames = [
        make_frame(1, 2, position="QB"),
        make_frame(2, 2, position="WR"),
        make_frame(3, position="TE"),
    ]
    late_frames = [
        make_frame(1, position="QB", team="away", route="GO"),
        make_frame(2, position="TE"),
    ]
    bios = [
        {"player_id": "bo/2", "high_school": school}
        for school in ("North", "North", None)
    ]
    old_lake, new_lake = (Lake(spark, str(tmp_path / name)) for name in ("old", "new"))
    for target_lake, tracking in (
        (old_lake, initial_frames),
        (new_lake, initial_frames + late_frames),
    ):
        target_lake.write_all(
            stage_lake(
                read_season(
                    spark, season_of(tracking=tracking, bios=bios, **shared_tables)
                )
            )
        )
    assert_rows_equal(
        export_changes(old_lake, new_lake, str(tmp_path / "export")),
        [
            ("qb_stats", 1, 1, 1, "update", 1, 1, "route,team"),
            ("wr_stats", 1, 1, 2, "delete", 1, 0, None),
            ("te_stats", 1, 1, 2, "insert", 0, 1, None),
            ("roster", None, None, 2, "update", 3, 3, "position"),
        ],
    )
    for name, old_df in old_lake.read_all().items():
        changes_df = spark.read.parquet(
            str(Path(tmp_path, "export", f"{name}.parquet"))
        )
        assert_rows_equal(
            apply_changes(old_df, changes_df), collect_rows(new_lake.read(name))
        )
