"""Test lake rankings against hand-computed values and ratings against a dense ridge solver."""

from statistics import fmean

import pytest

from gridlake import analytics
from gridlake.specs import with_shared_ctes
from tests.brute_force import solve_dense_ridge
from tests.builders import make_game, make_play
from tests.comparison import assert_rows_equal, collect_rows, run_sql


def test_pass_rush_counts_completions_as_plays_defended(spark, small_dir):
    assert_rows_equal(
        analytics.pass_rush_efficiency(spark, small_dir),
        [("BBB", 3, 1, 1 / 3, 1), ("AAA", 4, 1, 0.25, 2)],
    )


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_adjusted_player_yards(spark, request, source):
    data_dir = request.getfixturevalue(source)
    lineups_sql = """
        SELECT list(nfl_id), offense_play_result FROM player_plays
        WHERE offense_play_result IS NOT NULL GROUP BY game_id, play_id, offense_play_result
    """
    plays = collect_rows(run_sql(data_dir, with_shared_ctes(lineups_sql)))
    expected = [
        (player, sum(player in lineup for lineup, _ in plays), yards)
        for player, yards in solve_dense_ridge(plays, 100).items()
    ]
    assert_rows_equal(analytics.adjusted_player_yards(spark, data_dir), expected)


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_adjusted_pass_rush_ratings(spark, request, source):
    data_dir = request.getfixturevalue(source)
    matchups_sql = """
        SELECT if(possession_team = home_team_abbr, visitor_team_abbr, home_team_abbr),
            possession_team, pass_result = 'S'
        FROM plays JOIN games USING (game_id)
        WHERE pass_result IN ('C', 'I', 'IN', 'S')
            AND possession_team IN (home_team_abbr, visitor_team_abbr)
    """
    plays = collect_rows(run_sql(data_dir, matchups_sql))
    sack_rates = solve_dense_ridge(
        [([("rush", d), ("protection", o)], is_sack) for d, o, is_sack in plays], 50
    )
    defenses, offenses, sacks = zip(*plays, strict=True)
    expected = [
        (
            team,
            defenses.count(team),
            offenses.count(team),
            *(
                sack_rates.get((unit, team), fmean(sacks))
                for unit in ("rush", "protection")
            ),
        )
        for team in {*defenses, *offenses}
    ]
    assert_rows_equal(analytics.adjusted_pass_rush_ratings(spark, data_dir), expected)


def test_unit_with_no_plays_defaults_to_average_rating(spark, season_of):
    plays = [
        make_play(play_id, result, possession_team="AAA")
        for play_id, result in enumerate("SCCI")
    ]
    assert_rows_equal(
        analytics.adjusted_pass_rush_ratings(
            spark, season_of(games=[make_game()], plays=plays)
        ),
        [("AAA", 0, 4, 0.25, 0.25), ("BBB", 4, 0, 0.25, 0.25)],
    )
