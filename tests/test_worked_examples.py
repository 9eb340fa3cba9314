"""Test jobs on small inputs against hand-computed results, covering ties, nulls and boundaries."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from hashlib import sha256
from typing import NamedTuple

import pytest

from gridlake.catalog import JOBS
from tests.builders import make_frame, make_game, make_play, write_season
from tests.comparison import assert_rows_equal


class Example(NamedTuple):
    """Source tables and the expected result rows after applying the ``where`` filter."""

    tables: dict
    expected: list[tuple]
    where: str = "true"


def example(expected, where="true", **tables):
    return Example({"games": [make_game()], **tables}, expected, where)


def make_frames_for_plays(nfl_id, play_ids, **columns):
    return [make_frame(nfl_id, play_id=play_id, **columns) for play_id in play_ids]


def make_plays_from_outcomes(*outcomes, **columns):
    """Build plays from (pass result, yards) pairs, with play IDs starting at 1."""
    return [
        make_play(play_id, pass_result, offense_play_result=yards, **columns)
        for play_id, (pass_result, yards) in enumerate(outcomes, start=1)
    ]


def make_plays_from_descriptions(pass_result, *plays):
    return [
        make_play(
            play_id,
            pass_result,
            play_description=description,
            offense_play_result=yards,
        )
        for play_id, (description, yards) in enumerate(plays, start=1)
    ]


def bios(*player_ids, **columns):
    return [{"player_id": player_id, **columns} for player_id in player_ids]


def make_defender_frame(nfl_id, frame_id, x, y=0.0, **columns):
    return make_frame(
        nfl_id, frame_id, **{"team": "away", "position": "CB", **columns}, x=x, y=y
    )


def make_route_runner_frame(nfl_id, frame_id, x, **columns):
    return make_frame(nfl_id, frame_id, route="GO", x=x, y=0.0, **columns)


THREE_GAMES = [
    make_game(1, 1, "AAA", "BBB"),
    make_game(2, 2, "CCC", "AAA"),
    make_game(3, 4, "AAA", "CCC"),
]
PLAYER_NAMES = {1: "Al Ash", 2: "Bo de Birch", 3: "Cy Cedar", 4: "Col Cedar", 5: None}
NAMED_PLAYER_FRAMES = [
    row
    for nfl_id, name in PLAYER_NAMES.items()
    for row in make_frames_for_plays(nfl_id, range(1, 6), display_name=name)
]
MAX_HASH_NFL_ID = max(
    range(1, 52), key=lambda nfl_id: sha256(str(nfl_id).encode()).digest()
)

EXAMPLES = {
    "home_and_away_players": example(
        games=THREE_GAMES,
        tracking=[
            *(make_frame(1, game_id=game_id) for game_id in (1, 1, 2, 3, 9)),
            make_frame(1, 2, game_id=2, team="away"),
            *(
                make_frame(2, frame_id, team=side)
                for frame_id, side in enumerate(["home", "AWAY", None])
            ),
            make_frame(None),
            make_frame(None, 2, team="away"),
        ],
        expected=[(1, "AAA", "AAA", 2, 1), (1, "CCC", "AAA", 1, 1)],
    ),
    "home_players_across_weeks": example(
        games=THREE_GAMES,
        tracking=[
            make_frame(1, 9, display_name="First"),
            make_frame(1, 1, play_id=2, display_name="Later", position="QB"),
            make_frame(1, game_id=2, position="WR"),
            make_frame(1, game_id=3),
            make_frame(2),
            make_frame(2, game_id=2, team="away"),
        ],
        expected=[(1, 1, "AAA", 1, "First", None, 2, "CCC", 2, "WR")],
    ),
    "cleaning_funnel": example(
        games=THREE_GAMES,
        tracking=[
            make_frame(1),
            make_frame(1),
            make_frame(None),
            make_frame(None, game_id=2),
            make_frame(1, game_id=9),
        ],
        expected=[("all", 5, 2, 4, 2), ("week 1", 3, 2, 2, 1), ("week 2", 1, 1, 1, 0)],
    ),
    "player_game_bios": example(
        tracking=[
            make_frame(1, 5, game_id=9, jersey_number=7),
            make_frame(1, game_id=9, play_id=2),
            make_frame(2),
        ],
        bios=bios("al/1", "al/1", "bo/02", "2", None, birth_place="Here"),
        expected=[(1, 9, 1, None, 7, None, "al/1", "Here", None, None)] * 2,
    ),
    "player_team_history": example(
        games=THREE_GAMES,
        tracking=[
            make_frame(1, 1, team="away", position="WR"),
            make_frame(1, 2, jersey_number=4),
            make_frame(1, game_id=3, position="TE"),
            make_frame(1, game_id=2, team=None),
        ],
        expected=[
            (1, "AAA", None, 4, date(2023, 9, 10), date(2023, 10, 1), 2, 1),
            (1, "BBB", "WR", None, date(2023, 9, 10), date(2023, 9, 10), 1, 2),
        ],
    ),
    "full_roster": example(
        tracking=[
            make_frame(1, team=None, jersey_number=3),
            make_frame(1, 2),
            make_frame(2),
            make_frame(3, game_id=9),
        ],
        players=[{"nfl_id": 1, "college_name": "North"}],
        bios=bios("al/1", "al/1", "bo/02"),
        expected=[
            (1, None, None, "BBB", 3, "North", True, True, 2, True),
            (2, None, None, "AAA", None, None, True, False, 0, False),
        ],
    ),
    "sample_fifty_players": example(
        tracking=[make_frame(nfl_id, position="QB") for nfl_id in [*range(1, 52), 60]]
        * 2,
        plays=[make_play(pass_result=None)],
        players=[{"nfl_id": nfl_id} for nfl_id in range(1, 52)],
        bios=bios(*(f"x/{nfl_id}" for nfl_id in range(1, 52))) * 2,
        expected=[
            (nfl_id, 2, 0, 1, 0) for nfl_id in range(1, 52) if nfl_id != MAX_HASH_NFL_ID
        ],
    ),
    "blitz_outcomes": example(
        plays=[
            make_play(
                1,
                "S",
                possession_team="AAA",
                number_of_pass_rushers=5,
                offense_play_result=-6,
            ),
            make_play(2, "C", possession_team="AAA", number_of_pass_rushers=6),
            make_play(
                3,
                "IN",
                possession_team="AAA",
                number_of_pass_rushers=4,
                offense_play_result=0,
            ),
            make_play(4, "I", possession_team="AAA"),
            make_play(5, None, possession_team="AAA"),
            make_play(6, "C", possession_team="ZZZ"),
        ],
        expected=[
            ("BBB", "blitz", 2, 0.5, 1, 1, 0, -6.0),
            ("BBB", "standard", 1, 0.25, 0, 0, 1, 0.0),
            ("BBB", "unknown", 1, 0.25, 0, 0, 0, None),
        ],
    ),
    "defender_on_off": example(
        tracking=make_frames_for_plays(1, [1, 2, 3, 4], position="CB")
        + make_frames_for_plays(2, [1, 4], position="LB"),
        plays=make_plays_from_outcomes(("C", 9), ("I", 0), ("S", -3), ("C", None)),
        expected=[(1, "AAA", 3, 0, 2.0, None), (2, "AAA", 1, 2, 9.0, -1.5)],
    ),
    "defensive_lineups": example(
        tracking=[
            make_frame(nfl_id, play_id=play_id, position="CB")
            for play_id, lineup in enumerate(
                [[9], [9], [10], [2, 10], [2], [3], [11]], start=1
            )
            for nfl_id in lineup
        ],
        plays=make_plays_from_outcomes(("S", -4), ("C", None), *[("C", 1)] * 5),
        expected=[
            ("AAA", 1, [9], 2, 1, -4),
            ("AAA", 2, [2], 1, 0, 1),
            ("AAA", 3, [2, 10], 1, 0, 1),
            ("AAA", 4, [3], 1, 0, 1),
            ("AAA", 5, [10], 1, 0, 1),
        ],
    ),
    "qb_completion_streaks": example(
        games=[make_game(1, week=2), make_game(2, week=1)],
        tracking=[
            *make_frames_for_plays(1, range(1, 7), position="QB"),
            make_frame(1, game_id=2, position="QB"),
        ],
        plays=[
            make_play(game_id=2),
            *make_plays_from_outcomes(
                *zip(["S", "C", "IN", "C", None, "C"], range(6), strict=True)
            ),
        ],
        expected=[(1, 2, 2, 2, 1, 1, 2)],
    ),
    "qb_receiver_pairs": example(
        tracking=[
            *make_frames_for_plays(1, [1, 2, 3], position="QB"),
            *make_frames_for_plays(3, [1, 2], position="WR"),
            *make_frames_for_plays(2, [1], position="TE"),
            *make_frames_for_plays(4, [1, 3], position="WR"),
            *make_frames_for_plays(5, [1], position="WR", team=None),
        ],
        plays=make_plays_from_outcomes(("C", 8), ("I", None), ("S", -5)),
        expected=[(1, 2, 1, 1, 8, 1), (1, 3, 2, 1, 8, 2), (1, 4, 2, 1, 3, 3)],
    ),
    "qb_situation_splits": example(
        tracking=make_frames_for_plays(1, range(1, 7), position="QB"),
        plays=[
            make_play(1, "C", down=1, yards_to_go=3, offense_play_result=5),
            make_play(2, "IN", down=1, yards_to_go=4),
            make_play(3, "S", down=1, yards_to_go=7, offense_play_result=-2),
            make_play(4, "I", down=1, yards_to_go=8),
            make_play(5, "I"),
            make_play(6, None, down=2),
        ],
        expected=[
            (1, "1", "short", 1, 1, 0, 0, 5),
            (1, "1", "medium", 2, 0, 1, 1, -2),
            (1, "1", "long", 1, 0, 0, 0, 0),
            (1, "1", "all", 4, 1, 1, 1, 3),
            (1, "unknown", "unknown", 1, 0, 0, 0, 0),
            (1, "unknown", "all", 1, 0, 0, 0, 0),
            (1, "all", "all", 5, 1, 1, 1, 3),
        ],
    ),
    "qb_weekly_form": example(
        games=[make_game(week, week) for week in (1, 4, 5)],
        tracking=[
            *(make_frame(1, game_id=week, position="QB") for week in (1, 4, 5)),
            make_frame(2, position="QB"),
        ],
        plays=[
            make_play(offense_play_result=7),
            make_play(1, "I", game_id=4),
            make_play(1, "IN", game_id=5),
        ],
        expected=[
            (1, 1, 1, 1, 7, 7, 1.0, 1),
            (2, 1, 1, 1, 7, 7, 1.0, 1),
            (1, 4, 1, 0, 0, 7, 0.5, 1),
            (1, 5, 1, 0, 0, 7, 0.0, 1),
        ],
    ),
    "receiver_route_mix": example(
        tracking=[
            make_frame(1, play_id=play_id, position="WR", route=route)
            for play_id, route in enumerate(
                ["undefined", "OUT", "go", "go", None], start=1
            )
        ],
        plays=make_plays_from_outcomes(
            ("C", 1), ("I", 0), ("C", 1), (None, 0), ("C", 1)
        ),
        expected=[
            (1, "go", 2, 0.5, 1, 1),
            (1, "OUT", 1, 0.25, 0, 2),
            (1, "undefined", 1, 0.25, 1, 3),
        ],
    ),
    "reception_credits": example(
        tracking=NAMED_PLAYER_FRAMES,
        plays=make_plays_from_descriptions(
            "C",
            ("pass to A.Ash for 9", 9),
            ("pass to A.Ash for -2 (B.de Birch)", -2),
            ("pass to B.de Birch for some", None),
            ("pass to C.Cedar for 4", 4),
            (None, 1),
        ),
        expected=[(1, 2, 7, 9), (2, 1, None, None)],
    ),
    "sack_credits": example(
        tracking=NAMED_PLAYER_FRAMES,
        plays=make_plays_from_descriptions(
            "S",
            ("(1:00) Q.B sacked for -3 (A.Ash).", -3),
            ("Q.B sacked (A.Ash; C.Cedar)", -1),
            ("Q.B sacked (B.de Birch; N.Obody) (A.Ash)", -1),
            ("(A.Ash) Q.B sacked again", -1),
            (None, -1),
        ),
        expected=[(1, 2, 1, 1.5), (2, 1, 0, 0.5)],
    ),
    "roster_physical_profile": example(
        tracking=[
            make_frame(1, position="QB"),
            make_frame(2, position="QB"),
            make_frame(3),
        ],
        players=[
            {"nfl_id": 1, "height": "6-1", "weight": 200, "birth_date": "2023-09-01"},
            {"nfl_id": 2, "height": "70", "birth_date": "09/08/2023"},
            {"nfl_id": 3, "height": "tall"},
        ],
        bios=bios("a/1", "a/1", "b/2", "c/3"),
        expected=[("QB", 2, 71.5, 200.0, 5.5), ("unknown", 1, None, None, None)],
    ),
    "snap_shares": example(
        tracking=make_frames_for_plays(1, [1, 2, 3])
        + make_frames_for_plays(2, [1, 1])
        + make_frames_for_plays(3, [2], team=None),
        plays=[
            make_play(1, possession_team="AAA"),
            make_play(2, possession_team="AAA"),
            make_play(3),
        ],
        expected=[
            (1, "AAA", "offense", 1, 2, 2, 1.0),
            (1, "AAA", "offense", 2, 1, 2, 0.5),
            (1, "BBB", "defense", 3, 1, 1, 1.0),
        ],
    ),
    "coverage_assignments": example(
        tracking=[
            make_frame(None, 2, event="ball_snap"),
            make_frame(None, 4, event="pass_forward"),
            *(
                make_route_runner_frame(nfl_id, frame_id, x)
                for nfl_id, x in ((7, 0.0), (8, 10.0))
                for frame_id in range(6)
            ),
            *(
                make_defender_frame(1, frame_id, x)
                for frame_id, x in enumerate([9.0, 9.0, None, 5.0, 9.0], start=1)
            ),
        ],
        expected=[(1, 1, 1, 2, 7, 1, 5.0)],
    ),
    "receiver_separation": example(
        tracking=[
            make_frame(None, 2, event="pass_forward"),
            make_route_runner_frame(1, 3, 0.0, event="pass_forward"),
            *[make_route_runner_frame(1, 2, 0.0), make_route_runner_frame(2, 2, None)]
            * 2,
            make_defender_frame(9, 2, 5.0),
            make_defender_frame(8, 2, 3.0, 4.0, position=None),
            make_defender_frame(7, 2, 1.0, team="AWAY"),
        ],
        expected=[(1, 1, 1, "GO", 8, None, 5.0)],
    ),
    "nearest_defender_results": example(
        tracking=[
            *make_frames_for_plays(
                None, [1, 2, 3, 4], event="pass_arrived", x=0.0, y=0.0
            ),
            *(
                make_defender_frame(nfl_id, 1, sign * play_id, play_id=play_id)
                for nfl_id, sign in ((2, 1.0), (1, -1.0))
                for play_id in range(5)
            ),
            make_defender_frame(3, 1, 0.5, position="DB"),
        ],
        plays=make_plays_from_outcomes(("C", 12), ("C", None), ("IN", 30), ("S", -1)),
        expected=[(1, 3, 2, 1, 12, 2.0)],
    ),
    "field_heatmap": example(
        tracking=[
            *[
                make_frame(
                    1,
                    1,
                    position="WR",
                    play_direction="right",
                    x=25.0,
                    y=4.99,
                    speed=2.0,
                )
            ]
            * 2,
            make_frame(1, 2, position="WR", play_direction="left", x=15.0, y=53.3),
            make_frame(1, 3, position="WR", play_direction="left", x=20.01, y=48.3),
            make_frame(1, 4, position="WR", x=1.0, y=1.0),
        ],
        plays=[make_play(absolute_yardline=20)],
        expected=[("WR", 1, 0, 2, 2.0), ("WR", -1, 1, 1, None)],
    ),
    "compare_name_and_id_links": example(
        players=[{"nfl_id": 1, "display_name": "Émile Ash"}, {"nfl_id": 2}],
        bios=bios(
            "émileash/1", "émileash/1", "émileash", "emileash/1", "émileash/01", None
        ),
        expected=[(1, "émileash", 3, 2, 1), (2, None, 0, 0, 0)],
    ),
    "passer_id_crosswalk": example(
        tracking=make_frames_for_plays(2, [1], position="QB")
        + make_frames_for_plays(1, [2], position="QB")
        + [make_frame(3)],
        play_by_play=[
            {"game_id": 1, "play_id": play_id, "passer_player_id": passer}
            for play_id, passer in [
                (1, "a"),
                (1, "a"),
                (2, "a"),
                (1, "b"),
                (2, None),
                (3, "c"),
            ]
        ],
        expected=[("a", 1, 1, 2, 2), ("b", 2, 1, 1, 1)],
    ),
    "reconcile_play_sources": example(
        plays=make_plays_from_outcomes(
            ("C", 5), ("C", 5), ("C", 5), ("C", None), ("C", 5)
        ),
        play_by_play=[
            {
                "game_id": 1,
                "play_id": play_id,
                "play_type": play_type,
                "yards_gained": yards,
            }
            for play_id, play_type, reported_yards in [
                (1, "run", [5, 5, None]),
                (2, "pass", [6]),
                (3, "pass", [5, 6]),
                (4, "pass", [1]),
                (6, "pass", [2]),
                (7, "run", [2]),
            ]
            for yards in reported_yards
        ],
        expected=[
            (1, 1, 5, 3, 5, "match"),
            (1, 2, 5, 1, 6, "yards_differ"),
            (1, 3, 5, 2, None, "conflicting"),
            (1, 4, None, 1, 1, "yards_unknown"),
            (1, 5, 5, 0, None, "only_plays"),
            (1, 6, None, 1, 2, "only_play_by_play"),
        ],
    ),
    "approx_heavy_keys": example(
        tracking=[make_frame(None)] * 1995
        + [make_frame(1)] * 4
        + [make_frame(2, game_id=2)],
        expected=[("game", 1, 1999, 2000), ("player", 1, 4, 2000)],
    ),
    "frame_label_conflicts": example(
        tracking=[
            make_frame(1, 4, route="go", jersey_number=7),
            make_frame(1, 3, route="GO"),
            *[make_frame(1, 1, jersey_number=7), make_frame(1, 2, jersey_number=7)] * 2,
            make_frame(None, 1),
            make_frame(None, 2, team="football"),
        ],
        expected=[
            (1, 1, 1, "route", 3, None, 3, "GO"),
            (1, 1, 1, "jersey_number", 2, "7", 3, None),
        ],
    ),
    "orphan_key_report": example(
        games=[make_game(1), make_game(2)],
        tracking=[
            make_frame(1),
            make_frame(None, play_id=2),
            make_frame(2, game_id=9),
            make_frame(2, game_id=9),
        ],
        plays=[make_play(1), make_play(3), make_play(game_id=8)],
        players=[{"nfl_id": 1}, {"nfl_id": 3}],
        bios=bios("a/1", "a/1", "c/03", None),
        expected=[
            ("tracking_to_games", 2, 1, 2),
            ("plays_to_games", 2, 1, 1),
            ("games_to_tracking", 2, 1, 1),
            ("tracking_to_plays", 3, 2, 3),
            ("plays_to_tracking", 3, 2, 2),
            ("tracking_to_players", 2, 1, 2),
            ("players_to_bios", 2, 1, 1),
        ],
    ),
    "position_coverage": example(
        tracking=[
            *make_frames_for_plays(1, [1, 2], position="FS"),
            make_frame(1, 2),
            make_frame(2),
            make_frame(3, position="qb"),
        ],
        expected=[
            ("FS", "safeties_stats", 2, 1),
            (None, None, 1, 1),
            ("qb", None, 1, 1),
        ],
    ),
    "profile_columns": example(
        tracking=[
            make_frame(1, frame_id, route=route, x=x)
            for frame_id, (route, x) in enumerate(
                [("GO", 0.0), ("go", -0.0), ("", 1.0), (None, 1.0)]
            )
        ],
        where="column_name IN ('route', 'x', 'weight')",
        expected=[
            ("tracking", "route", "string", 4, 1, 4),
            ("tracking", "x", "double", 4, 0, 2),
            ("players", "weight", "int", 0, 0, 0),
        ],
    ),
    "tracking_gap_report": example(
        tracking=[
            *(
                make_frame(1, frame_id, x=x, y=0.0)
                for frame_id, x in [(1, 0.0), (1, 0.0), (2, 10.0), (3, 20.5), (6, 90.0)]
            ),
            make_frame(1, 7),
            *(
                make_frame(None, frame_id, x=x, y=0.0)
                for frame_id, x in [(1, 0.0), (2, 50.0), (4, 0.0)]
            ),
            make_frame(2, play_id=2),
        ],
        expected=[(1, 1, 2, 1, 3, 2, 1, 1), (1, 2, 1, 0, 0, 0, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently and yield their futures, keyed by job name."""

    def check_example(name: str, data_dir: str) -> None:
        result_df = JOBS[name](spark.newSession(), data_dir)
        assert_rows_equal(
            result_df.filter(EXAMPLES[name].where), EXAMPLES[name].expected
        )

    def submit_example(name: str) -> Future:
        data_dir = write_season(tmp_path_factory.mktemp(name), **EXAMPLES[name].tables)
        return pool.submit(check_example, name, data_dir)

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: submit_example(name)
        for name in (item.callspec.params["name"] for item in module_items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()
