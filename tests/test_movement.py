"""Tests for route similarity against a brute-force search, and for gap-filling limits."""

from collections import defaultdict

import numpy as np
import pytest

from gridlake import movement
from gridlake.session import overridden_settings
from gridlake.specs import get_job_sql
from tests.brute_force import assert_approximate_neighbors
from tests.builders import make_frame
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)


def get_shapes(data_dir):
    coordinates_sql = """
        SELECT DISTINCT game_id, play_id, nfl_id, frame_id, x, y, route, play_direction
        FROM tracking WHERE nfl_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    """
    tracks = defaultdict(list)
    for row in collect_rows(run_sql(data_dir, coordinates_sql)):
        tracks[row[:3]].append(row[3:])
    shapes = {}
    for key, rows in tracks.items():
        _, xs, ys, routes, directions = zip(*sorted(rows), strict=True)
        if len(rows) > 1 and routes[0] is not None:
            points = np.column_stack([xs, ys])
            shape = (points[np.arange(1, 8) * (len(rows) - 1) // 7] - points[0]).ravel()
            shapes[key] = -shape if directions[0] == "left" else shape
    return shapes


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_similar_routes(spark, request, source):
    data_dir = request.getfixturevalue(source)
    actual = collect_rows(movement.similar_routes(spark, data_dir))
    neighbors = [(row[:3], row[4:7], row[3], row[7]) for row in actual]
    assert_approximate_neighbors(neighbors, get_shapes(data_dir), 5)


@pytest.mark.parametrize(
    "job", [movement.coverage_assignments, movement.receiver_separation]
)
def test_matchup_jobs_match_sql_with_broadcast_disabled(spark, odd_dir, job):
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(job(spark, odd_dir), odd_dir, get_job_sql(job))


def test_only_short_interior_gaps_are_interpolated(spark, season_of):
    x_by_frame = {1: None, 2: 0.0, 3: None, 5: 6.0, 11: 9.0, 12: None}
    data_dir = season_of(
        tracking=[
            make_frame(1, frame_id, x=x, y=1.0) for frame_id, x in x_by_frame.items()
        ]
        * 2
    )
    assert_rows_equal(
        movement.fill_missing_frames(spark, data_dir),
        [(1, 1, 1, 3, 2.0, 1.0, False), (1, 1, 1, 4, 4.0, 1.0, True)],
    )


def test_distance_excludes_position_jumps_but_includes_steps_across_frame_gaps(
    spark, season_of
):
    x_by_frame = {1: 0.0, 2: 10.0, 3: 20.5, 5: 40.5}
    data_dir = season_of(
        tracking=[
            make_frame(1, frame_id, x=x, y=1.0) for frame_id, x in x_by_frame.items()
        ]
    )
    assert_rows_equal(
        movement.player_play_movement(spark, data_dir), [(1, 1, 1, 4, 2.0, None, 30.0)]
    )
