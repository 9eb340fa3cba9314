"""Test streaming jobs with late, duplicate and out-of-order rows. Each batch restarts the query."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridlake import streaming
from gridlake.sinks.lake import Lake
from gridlake.sinks.versions import UpsertTable
from gridlake.sources.schemas import TRACKING, to_ddl
from gridlake.sources.season import read_season, with_side
from gridlake.streaming.feed import FrameLoader, live_delivery_monitor
from gridlake.streaming.participation import LivePositionTables, live_participation
from gridlake.streaming.replay import run_available_now
from gridlake.streaming.throws import live_time_to_throw
from gridlake.streaming.workload import live_player_load, live_player_stints
from tests import plain_readers, small_season
from tests.builders import (
    make_arrow_table,
    after_kickoff,
    make_frame,
    make_game,
    make_play,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import crash_after, corrupt_parquet_pages


@pytest.fixture
def season(spark, season_of):
    return read_season(spark, season_of(games=[make_game()], plays=[make_play()]))


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends rows, restarts the job on the same path and reads its output."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def run_batch(make_job, rows, *job_args):
        pq.write_table(
            make_arrow_table("tracking", rows),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        frames_df = with_side(
            spark.readStream.schema(to_ddl(TRACKING)).parquet(str(feed_dir))
        )
        job = make_job(frames_df, str(tmp_path / "live"), *job_args)
        run_available_now(job)
        return job.read()

    return run_batch


def test_participation_uses_earliest_frame_and_ignores_duplicates(send, season):
    second_frame = make_frame(1, 2, position="WR", route="GO")
    first_result_df = send(
        live_participation,
        [second_frame, make_frame(None), make_frame(game_id=9)],
        season.games,
    )
    assert_rows_equal(first_result_df, [(1, 1, 1, "AAA", "WR", "GO", 2, 1)])
    second_result_df = send(
        live_participation, [second_frame, make_frame(1, 1, team=None)], season.games
    )
    assert_rows_equal(second_result_df, [(1, 1, 1, "BBB", None, None, 1, 2)])


def test_late_frames_move_and_delete_position_table_rows(spark, send, season, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))

    def update_position_tables(rows):
        return send(LivePositionTables, rows, season, lake).select(
            "nfl_id", "table_name", "team"
        )

    initial_frames = [
        make_frame(1, 2, position="QB"),
        make_frame(2, 2, position="WR"),
        make_frame(3, 2, position="WR"),
    ]
    assert_rows_equal(
        update_position_tables(initial_frames),
        [(1, "qb_stats", "AAA"), (2, "wr_stats", "AAA"), (3, "wr_stats", "AAA")],
    )
    late_frames = [
        make_frame(1, position="QB", team="away"),
        make_frame(2, position="TE"),
        make_frame(3, position="RB"),
    ]
    assert_rows_equal(
        update_position_tables(late_frames + initial_frames),
        [(1, "qb_stats", "BBB"), (2, "te_stats", "AAA")],
    )


def test_position_tables_prune_stored_games_between_batch_game_ids(
    spark, send, season_of, tmp_path
):
    data_dir = season_of(
        games=[make_game(k) for k in (1, 5, 9)],
        plays=[make_play(game_id=k) for k in (1, 5, 9)],
    )
    job_args = read_season(spark, data_dir), Lake(spark, str(tmp_path / "lake"))
    send(LivePositionTables, [make_frame(game_id=5, position="QB")], *job_args)
    for path in (tmp_path / "live" / "changes").rglob("part-*"):
        corrupt_parquet_pages(path)
    result_df = send(
        LivePositionTables,
        [make_frame(game_id=k, position="QB") for k in (1, 9)],
        *job_args,
    )
    assert_rows_equal(result_df.select("game_id"), [(1,), (5,), (9,)])


def test_frame_loader_prunes_stored_games_between_batch_game_ids(spark, tmp_path):
    header = "gameId,playId,frameId\n"
    landing_dir = write_files(tmp_path / "landing", {"week1.csv": f"{header}5,1,1"})
    loader = FrameLoader(spark, landing_dir, str(tmp_path / "live"))
    run_available_now(loader)
    for path in (tmp_path / "live" / "frames").glob("part-*"):
        corrupt_parquet_pages(path)
    write_files(tmp_path / "landing", {"week2.csv": f"{header}1,1,1\n9,1,1"})
    run_available_now(loader)
    assert_rows_equal(
        loader.read().filter("game_id < 5 OR game_id > 5").select("game_id"),
        [(1,), (9,)],
    )


def test_late_snap_inserts_updates_or_deletes_time_to_throw_row(send):
    def make_event(name, seconds, nfl_id=None):
        return make_frame(
            nfl_id, int(seconds * 2), event=name, frame_time=after_kickoff(seconds)
        )

    end_events = [
        make_event("qb_sack", 60),
        make_event("pass_forward", 60, nfl_id=1),
        make_event("qb_sack", 50),
    ]
    assert_rows_equal(send(live_time_to_throw, end_events), [])
    for snap_seconds, expected in [
        (50, [(1, 1, after_kickoff(50), after_kickoff(60), "pass_forward", 10.0)]),
        (20, [(1, 1, after_kickoff(20), after_kickoff(50), "qb_sack", 30.0)]),
        (19.5, []),
    ]:
        assert_rows_equal(
            send(live_time_to_throw, [make_event("ball_snap", snap_seconds)]), expected
        )


def test_player_load_uses_sliding_windows_and_deduplicates_across_batches(send):
    before_boundary = make_frame(1, 1, frame_time=after_kickoff(299.5), speed=2.0)
    on_boundary = make_frame(1, 2, frame_time=after_kickoff(300), speed=4.0)
    send(live_player_load, [on_boundary])
    assert_rows_equal(
        send(live_player_load, [before_boundary, on_boundary, make_frame(1, 3)]),
        [
            (1, after_kickoff(-300), 1, 2.0, 2.0),
            (1, after_kickoff(0), 2, 3.0, 4.0),
            (1, after_kickoff(300), 1, 4.0, 4.0),
        ],
    )


def test_late_frame_merges_two_stints(send):
    def make_frame_at(play_id, seconds):
        return make_frame(play_id=play_id, frame_time=after_kickoff(seconds))

    initial_frames = [
        make_frame_at(1, 0),
        make_frame_at(3, 360),
        make_frame_at(4, 540.5),
    ]
    assert send(live_player_stints, initial_frames).count() == 3
    assert_rows_equal(
        send(live_player_stints, [make_frame_at(2, 180), make_frame_at(1, 0)]),
        [
            (1, 1, after_kickoff(0), after_kickoff(360), 3, 3),
            (1, 1, after_kickoff(540.5), after_kickoff(540.5), 1, 1),
        ],
    )


def test_batch_retry_after_crash_is_idempotent(send, season, monkeypatch):
    send(live_delivery_monitor, [make_frame()], season.games)
    crash_after(monkeypatch, UpsertTable, "upsert")
    with pytest.raises(StreamingQueryException):
        send(live_delivery_monitor, [make_frame(), make_frame(game_id=9)], season.games)
    result_df = send(live_delivery_monitor, [make_frame(2, x=1.0, y=1.0)], season.games)
    assert_rows_equal(result_df, [(date(2023, 9, 11), 4, 0, 3, 1, after_kickoff(0.5))])


def test_upsert_results_are_consistent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"], 2
    )
    expected = {}
    for batch_id, key in enumerate([1, 2, 1, 3, 2]):
        table.upsert(spark.sql(f"SELECT {key} AS key, {batch_id} AS value"), batch_id)
        expected[key] = batch_id
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.changed_by(batch_id), [(key, batch_id)])


def test_frames_are_loaded_exactly_once_despite_duplicate_files_and_crash(
    spark, tmp_path, monkeypatch
):
    landing_dir = write_files(
        tmp_path / "landing", {"a/week1.csv": small_season.WEEK_1_CSV}
    )
    loader = FrameLoader(spark, landing_dir, str(tmp_path / "live"))
    crash_after(monkeypatch, FrameLoader, "append_new")
    with pytest.raises(StreamingQueryException):
        run_available_now(loader)
    later_files = {
        "b/week1.csv": small_season.WEEK_1_CSV,
        "b/week2.csv": small_season.WEEK_2_CSV,
        "b/week3.csv.tmp": small_season.WEEK_2_CSV.replace("2018", "2019"),
    }
    write_files(tmp_path / "landing", later_files)
    run_available_now(loader)
    assert loader.read().count() == 31


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_file_replay_loads_all_distinct_frames(spark, request, season_of, source):
    data_dir = request.getfixturevalue(source)
    files = dict(collect_rows(pq.read_table(f"{data_dir}/landing_files.parquet")))
    expected_sql = """
        SELECT game_id, play_id, count(*) AS frame_rows, count(DISTINCT nfl_id) AS players,
            max(frame_id) AS last_frame_id
        FROM tracking GROUP BY ALL
    """
    parsed_dir = season_of(**plain_readers.read_tables(files))
    assert_matches_sql(
        streaming.stream_tracking_files(spark, data_dir), parsed_dir, expected_sql
    )
