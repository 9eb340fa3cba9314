"""Tests for lookups, previews and the accuracy of approximate aggregates."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridlake import profiling
from gridlake.profiling.browse import lookup, lookup_all, preview
from gridlake.profiling.estimates import (
    store_week_sketches,
    estimate_weekly_distinct_counts,
)
from gridlake.sources.season import read_season
from tests.comparison import assert_rows_equal, collect_rows, run_sql
from tests.small_season import FIRST_GAME, SECOND_GAME_ID


@pytest.mark.parametrize(
    ("ids", "rows"),
    [
        ({"game_id": SECOND_GAME_ID}, 11),
        ({"play_id": 75}, 14),
        ({"play_id": 75, "nfl_id": 2}, 3),
        ({"game_id": FIRST_GAME, "play_id": 75, "nfl_id": 2}, 2),
    ],
)
def test_lookup_by_any_combination_of_ids(spark, small_dir, ids, rows):
    tracking_df = read_season(spark, small_dir).tracking
    keys_df = spark.range(1).select(
        *(lit(value).alias(name) for name, value in ids.items())
    )
    assert (
        lookup(tracking_df, **ids).count()
        == lookup_all(tracking_df, keys_df).count()
        == rows
    )


def test_preview_applies_projection_filter_and_limit(spark, small_dir):
    players_df = read_season(spark, small_dir).players
    preview_df = preview(
        players_df, ["weight", "display_name"], "college_name = 'North'", rows=2
    )
    assert_rows_equal(preview_df, [(188, "Kit Kale"), (190, "Bo Birch")])


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_speed_quantiles_are_within_rank_error(spark, request, source):
    data_dir = request.getfixturevalue(source)
    speeds_sql = """
        SELECT position, list(speed) FROM tracking
        WHERE nfl_id IS NOT NULL AND position IS NOT NULL AND speed IS NOT NULL GROUP BY ALL
    """
    speeds_by_position = dict(collect_rows(run_sql(data_dir, speeds_sql)))
    estimates = profiling.approx_speed_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(speeds_by_position)
    for row in estimates:
        speeds = np.array(speeds_by_position[row.position])
        assert (row.frames, row.top_speed) == (len(speeds), speeds.max())
        tolerance = 0.005 + 1 / len(speeds)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (speeds < estimate).mean() - tolerance <= quantile
            assert (speeds <= estimate).mean() + tolerance >= quantile


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_weekly_reach_is_within_five_percent(spark, request, source):
    data_dir = request.getfixturevalue(source)
    exact_counts_sql = """
        WITH seen AS (FROM tracking JOIN games USING (game_id) WHERE nfl_id IS NOT NULL)
        SELECT week, count(*), count(DISTINCT nfl_id), count(DISTINCT (game_id, play_id, nfl_id)),
            (SELECT count(DISTINCT nfl_id) FROM seen earlier WHERE earlier.week <= seen.week)
        FROM seen GROUP BY week
    """
    estimates = collect_rows(profiling.approx_weekly_reach(spark, data_dir))
    for estimate, expected in zip(
        estimates, collect_rows(run_sql(data_dir, exact_counts_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_weekly_sketches_update_incrementally(spark, small_dir, tmp_path):
    season = read_season(spark, small_dir)
    for game_id in (FIRST_GAME, SECOND_GAME_ID, SECOND_GAME_ID):
        store_week_sketches(
            lookup(season.tracking, game_id), season.games, str(tmp_path)
        )
    assert_rows_equal(
        estimate_weekly_distinct_counts(spark, str(tmp_path)),
        [(1, 17, 9, 15, 9), (2, 11, 6, 11, 11)],
    )
