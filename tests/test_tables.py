"""Test the table builders and their options on the small season dataset."""

from dataclasses import replace
from datetime import date

import pytest

from gridlake.sources.season import read_season
from gridlake.tables.participation import participation
from gridlake.tables.positions import SAFETIES_STATS, WR_STATS, build_position_rows
from gridlake.tables.roster import build_roster_rows
from tests.comparison import assert_rows_equal, collect_rows
from tests.small_season import FIRST_GAME, SECOND_GAME_ID, TABLE_ROW_COUNTS


@pytest.fixture
def season(spark, small_dir):
    return read_season(spark, small_dir)


def test_participation_excludes_ball_by_default(season):
    assert participation(season.tracking, season.games).count() == 26
    with_ball_df = participation(season.tracking, season.games, keep_ball=True)
    assert collect_rows(with_ball_df.filter("nfl_id IS NULL"), "side", "team") == [
        ("football", "BBB")
    ]


def test_roster_keeps_first_teams_and_cleans_attributes(season):
    columns = [
        "nfl_id",
        "team",
        "jersey_number",
        "height",
        "height_inches",
        "birth_date",
    ]
    assert_rows_equal(
        build_roster_rows(season).select(columns),
        [
            (1, "AAA", 12, 6.2, 74, date(1990, 1, 15)),
            (2, "AAA", 81, 5.1, 71, date(1991, 3, 4)),
            (3, "AAA", 87, 6.2, 75, date(1992, 7, 30)),
            (4, "AAA", 52, 5.1, 70, None),
            (5, "AAA", 24, 5.9, 71, date(1993, 12, 31)),
            (6, "BBB", 7, 6.0, 72, date(1989, 5, 5)),
            (7, "BBB", 11, 6.0, 72, date(1994, 2, 28)),
        ],
    )


@pytest.mark.parametrize(
    ("options", "added"),
    [
        ({"sides": "both"}, [9]),
        ({"how": "left"}, [8]),
        ({"sides": "both", "how": "left"}, [8, 9, 10, 11]),
    ],
)
def test_roster_options_include_additional_players(season, options, added):
    assert_rows_equal(
        build_roster_rows(season, **options).select("nfl_id"),
        zip([*range(1, 8), *added]),
    )


def test_position_tables_contain_only_plays_for_their_positions(season):
    positions_df = build_position_rows(season)
    assert (
        dict(positions_df.groupBy("table_name").count().collect()) | {"roster": 7}
        == TABLE_ROW_COUNTS
    )
    assert_rows_equal(
        WR_STATS.select(positions_df).select(
            "game_id", "nfl_id", "team", "play_description"
        ),
        [
            (FIRST_GAME, 2, "AAA", 'short left, "quick" throw'),
            (SECOND_GAME_ID, 2, "BBB", "deep right"),
            (SECOND_GAME_ID, 7, "BBB", "deep right"),
        ],
    )


def test_position_groups_can_be_extended(season):
    extended_group = replace(SAFETIES_STATS, positions=["SS", "FS", "DB"])
    assert collect_rows(
        extended_group.select(build_position_rows(season, [extended_group])), "nfl_id"
    ) == [(10,), (11,)]
