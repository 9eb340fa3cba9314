"""A randomly generated test season in which nearly every value is an edge case.

Values are sampled from small sets so that ties, name collisions and duplicates are common. Only
the source tables' guarantees hold: their key constraints, and that rows with the same frame key
are exact duplicates.
"""

import random
from datetime import timedelta

from tests import small_season
from tests.builders import (
    KICKOFF,
    after_kickoff,
    make_frame,
    make_game,
    make_landing_rows,
    make_play,
)

TEAMS = {"007": "Agents", "A/B =%": "Symbols", "ÉÉ": "Accents", "": "Blanks"}
NAMES = [
    "Al Ash",
    "Abe Ash",
    "AL ASH",
    "Al  Ashe",
    "A.J. O'Neil Jr.",
    "Émile Ñandú",
    "Bo Birch",
    "Cy (Cedar)",
    "𝒜da Oak",
    "Mononym",
    "Di",
    "",
    None,
]
POSITIONS = "QB QB WR WR TE TE OLB MLB SS FS CB CB DB S qb".split() + [None]
ROUTES = ["GO", "SLANT", "undefined", "", None, None]
SIDES = ["home", "home", "home", "away", "away", "away", "HOME", None]
EVENTS = {2: "ball_snap", 5: "pass_forward", 6: "qb_sack", 7: "pass_arrived"}
HEIGHTS = [
    "6-2",
    "5-11",
    " 75 ",
    "69",
    "6.2",
    "6-2-0",
    "tall",
    "188cm",
    "",
    "-6",
    "10-1",
    None,
]
BIRTH_DATES = [
    "1996-10-03",
    "10/03/1995",
    "3/4/1996",
    "02/30/1996",
    "1996-10-03 ",
    "",
    None,
]
PERSONNEL = ["1 RB, 1 TE, 3 WR", "6 OL,2RB , 3WR,4 WR", "123 RB, 1 rb, 5 DB", "", None]
PLAYER_IDS = list(range(1, 25))

# Synthetic test files that are deliberately malformed.
MALFORMED_FILES = {
    "late/week3.csv": (
        "\r\n\r\nx,surplus,nflId,gameId,playId,frameId,frameTime,displayName,team,jerseyNumber\r\n"
        '1.5,?,1,5,1,1,2023-09-10T17:12:48.700Z,"Ash, Al ""Ace""",home,12a\r\n'
        "\r\n"
        "12d,?,NA,5,1,1,2023-09,Football,football,?\r\n"
        "12d,?,NA,5,1,1,2023-09,Football,football,?\r\n"
        "NaN,?,2,5,1,2,2023-09-10T17:12:49, Émile\\n ,away,7.5,one,too many\r\n"
        "-1e1,?,3,5\r\n"
        " \r\n"
        '.5,?,4,5,1,3,2023-09-10T19:12:50+02:00,"cut, off'
    ),
    "late/week4.csv": "gameId,playId,frameId",
    "late/week5.csv": "",
    "late/week5.csv.tmp": small_season.WEEK_1_CSV,
    "late/Week6.csv": small_season.WEEK_1_CSV,
    "weekly/notes.csv": small_season.WEEK_1_CSV,
    "again/week1.csv": small_season.WEEK_1_CSV,
    "again/games.csv": small_season.GAMES_CSV + "5,CCC,NA,3\n",
    "again/plays.csv": small_season.PLAYS_CSV.replace("\n", "\r\n"),
    "one/Basic_Stats.json": '\n {"Player_Id": "h\\u00e1l\\/8/x", "Other": [1], "Position": null}',
    "odd/Basic_Stats.json": '[{"Player_Id": "a/"}, {"Player_Id": "abc"}, {}, {"player_id": "x/1"}]',
    "cut/Basic_Stats.json": '[{"Player_Id": "kitkale/11"}, {"Player_Id": "jo',
    "open/Basic_Stats.json": '[{"Player_Id": "kitkale/11"}',
    "two/Basic_Stats.json": '{"Player_Id": "kitkale/11"}{"Player_Id": "kitkale/11"}',
    "tail/Basic_Stats.json": '[{"Player_Id": "kitkale/11"}] and more',
    "mixed/Basic_Stats.json": '[{"Player_Id": "kitkale/11"}, 7]',
    "holes/Basic_Stats.json": '[{"Player_Id": "kitkale/11"}, null]',
    "quotes/Basic_Stats.json": "[{'Player_Id': 'kitkale/11'}]",
    "null/Basic_Stats.json": "null",
    "none/Basic_Stats.json": "[]",
    "blank/Basic_Stats.json": "",
}
FILES = small_season.SOURCE_FILES | MALFORMED_FILES


def _abbreviate_name(name: str | None) -> str:
    return f"{name[0]}.{name.partition(' ')[2]}" if name else "Nobody"


def _slugify(name: str | None) -> str:
    return (name or "").replace(" ", "").lower()


def _random_play(rng: random.Random, game_id: int, play_id: int) -> dict:
    player_a = _abbreviate_name(rng.choice(NAMES))
    player_b = _abbreviate_name(rng.choice(NAMES))
    descriptions = [
        f"(9:06) Q.B pass to {player_a} for 3 yards, sacked later ({player_b}).",
        f"(9:06) Q.B sacked for -3 yards ({player_a}; {player_b}). Lateral to {player_b} for 1\n(note)",
        f"Q.B sacked ({player_a}; {player_a}) to {player_a} for 2 and to {player_b} for 2",
        f"({player_a}) Q.B sacked, unclosed ({player_b}",
        None,
    ]
    return make_play(
        play_id,
        rng.choice(["C", "C", "C", "C", "I", "S", "S", "IN", "R", "c", None]),
        game_id=game_id,
        play_description=rng.choice(descriptions),
        down=rng.choice([1, 1, 1, 3, None]),
        yards_to_go=rng.choice([3, 4, 7, 8, None]),
        possession_team=rng.choice([*TEAMS, None]),
        play_type=rng.choice(["play_type_pass"] * 4 + ["play_type_sack", None]),
        absolute_yardline=rng.choice([5, 10, None]),
        personnel_o=rng.choice(PERSONNEL),
        personnel_d=rng.choice(PERSONNEL),
        number_of_pass_rushers=rng.choice([4, 5, None]),
        offense_play_result=rng.choice([-7, 0, 5, 5, 12, None]),
    )


def _random_track(
    rng: random.Random, game_id: int, play_id: int, nfl_id: int | None
) -> list[dict]:
    def sample_attributes() -> dict:
        return {
            "display_name": rng.choice(NAMES),
            "jersey_number": rng.choice([0, 7, None]),
            "position": POSITIONS[(nfl_id or 0) % 16] if rng.random() < 0.8 else None,
            "team": rng.choice(SIDES),
            "play_direction": rng.choice(["left", "right", "right", None]),
            "route": rng.choice(ROUTES),
        }

    rows, default_attributes = [], sample_attributes()
    for frame_id in rng.sample([*range(1, 9), 12, 19], rng.randint(1, 10)):
        row = make_frame(
            nfl_id,
            frame_id,
            game_id=game_id,
            play_id=play_id,
            frame_time=after_kickoff(game_id * 3600 + play_id * 92 + frame_id / 2),
            x=rng.choice([0.0, 3.0, 4.99, 6.0, 10.0, -40.0, None]),
            y=rng.choice([0.0, 4.0, 8.0, 8.3, 48.3, None]),
            speed=rng.choice([0.0, -0.0, 1.5, 9.25, None]),
            event=EVENTS.get(
                rng.choice([frame_id] * 12 + [None] * 17 + [frame_id + 1])
            ),
            delivered_at=KICKOFF
            + timedelta(days=game_id * 12, hours=rng.choice([2, 6, 7, 600])),
            **(default_attributes if rng.random() < 0.85 else sample_attributes()),
        )
        rows += [row] * rng.choice([1] * 20 + [2, 2, 40])
    return rows


def _random_bio(rng: random.Random) -> dict:
    slug = _slugify(rng.choice(NAMES))
    nfl_id = rng.choice(PLAYER_IDS)
    candidate_ids = [f"{slug}/{nfl_id}"] * 4 + [
        f"{slug}x/{nfl_id}/z",
        f"{slug}/0{nfl_id}",
        slug,
        None,
    ]
    return {
        "player_id": rng.choice(candidate_ids),
        "number": rng.choice(["7", "NA", None]),
        "current_team": rng.choice([*TEAMS.values(), None]),
        "current_status": rng.choice(["Active", "Active", "active", None]),
        "high_school": rng.choice(["North", "", None]),
    }


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all source tables. Game 1 has a third of the plays, and game 9 is not scheduled."""
    rng = random.Random(seed)
    play_keys = [(g, p) for g in range(1, 10) for p in range(1, 25 if g == 1 else 7)]
    tracking = [
        row
        for key in play_keys[1:]
        for nfl_id in [None, *rng.sample(PLAYER_IDS, 11)]
        for row in _random_track(rng, *key, nfl_id)
    ]
    rng.shuffle(tracking)
    week_by_game = {1: 2, 2: 1, 3: 2, 4: 3, 5: 7, 6: 12, 7: 13, 8: 14, 10: 15}
    return {
        "tracking": tracking,
        "games": [
            make_game(g, week, *rng.sample(list(TEAMS), 2))
            for g, week in week_by_game.items()
        ],
        "plays": [_random_play(rng, *key) for key in play_keys if rng.random() < 0.95],
        "players": [
            {
                "nfl_id": nfl_id,
                "display_name": rng.choice(NAMES),
                "height": HEIGHTS[nfl_id % len(HEIGHTS)],
                "weight": rng.choice([200, 215, None]),
                "birth_date": BIRTH_DATES[nfl_id % len(BIRTH_DATES)],
                "college_name": rng.choice(["North", "NORTH", "North ", "Éast", None]),
            }
            for nfl_id in [*PLAYER_IDS[1:], 99]
        ],
        "bios": [_random_bio(rng) for _ in range(70)],
        "season_roster": [
            {
                "gsis_id": f"00-{rng.randint(1, 25)}",
                "full_player_name": rng.choice([*NAMES, "Emile Nandu", "AJ ONeil"]),
                "team": rng.choice([*TEAMS, "ZZZ", None]),
            }
            for _ in range(50)
        ],
        "play_by_play": [
            {
                "game_id": rng.randint(1, 10),
                "play_id": rng.randint(1, 8),
                "play_type": rng.choice(["pass", "run", None]),
                "passer_player_id": rng.choice(["00-1", "00-2", "00-2 ", None]),
                "yards_gained": rng.choice([5, 12, None]),
            }
            for _ in range(120)
        ],
        "teams": [
            {"team_abbr": abbr, "team_name": name} for abbr, name in TEAMS.items()
        ],
        "landing_files": make_landing_rows(FILES),
    }
