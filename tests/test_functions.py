"""Unit tests for the column expressions."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from gridlake.functions.attributes import height_inches, listed_height, parse_date
from gridlake.functions.geometry import nearest_player
from gridlake.functions.identity import (
    id_text,
    linked_id,
    name_key,
    name_slug,
    short_name,
)
from gridlake.functions.plays import personnel_count, team_of_side
from gridlake.sources.csv_files import split_fields
from gridlake.tables.frames import get_track_steps
from tests.builders import make_arrow_table, make_frame

INVALID_HEIGHTS = dict.fromkeys(
    [None, "", "tall", "188cm", "6-2-0", "-6", "6-", "74\n", "1e1"]
)
INVALID_DATES = dict.fromkeys(
    [None, "", "x", "3/4/1991", "02/30/1991", "1991-3-4", " 1991-03-04"]
)


def wide_receivers(personnel):
    return personnel_count(personnel, "WR")


CASES = {
    listed_height: {
        "6-2": 6.2,
        "5-1": 5.1,
        "5-10": 5.1,
        " 5-11 ": 5.1,
        "6.25": 6.2,
        "6.35": 6.4,
        "73.8": 6.2,
        **{str(inches): round(inches / 12, 1) for inches in range(10, 121)},
        **INVALID_HEIGHTS,
    },
    height_inches: {
        "6-2": 74,
        "5-10": 70,
        " 71 ": 71,
        "6.2": None,
        "9" * 30: None,
        "999999999-1": None,
        **INVALID_HEIGHTS,
    },
    parse_date: {
        "03/04/1991": date(1991, 3, 4),
        "1991-03-04": date(1991, 3, 4),
        "02/29/1992": date(1992, 2, 29),
        **INVALID_DATES,
    },
    name_slug: {"alash/1": "alash", "abc": "abc", "/1": "", None: None},
    id_text: {"alash/1": "1", "a/1/z": "1", "a/": "", "abc": None, None: None},
    linked_id: {
        "a/1": 1,
        "a/-1/z": -1,
        "a/01": None,
        "a/ 1": None,
        "a/+1": None,
        "a/1x": None,
    },
    name_key: {
        "A.J. O'Neil Jr.": "a.j.o'neiljr.",
        "ÉMILE Ash": "émile ash",
        None: None,
    },
    short_name: {
        "Al Ash Jr.": "A.Ash Jr.",
        "𝒜da Oak": "𝒜.Oak",
        "Mononym": None,
        None: None,
    },
    wide_receivers: {
        "1 RB, 1 TE, 3 WR": 3,
        "1 RB,12WR ,4 WR": 12,
        "123 WR, 2 WR": 2,
        "3 wr, 3 WRX, WR": 0,
        "": 0,
    },
    split_fields: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"$1\\",x': ["$1\\", "x"],
        "6'0\",200": ["6'0\"", "200"],
        '1,"cut, off': ["1", "cut, off"],
        '"' + 'long ""text"", ' * 20_000 + '",end': ['long "text", ' * 20_000, "end"],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    input_df = spark.createDataFrame(pa.table({"text": list(CASES[function])}))
    assert (
        dict(input_df.select("text", function(col("text"))).collect())
        == CASES[function]
    )


def test_non_home_sides_map_to_visitor_team(spark):
    sides_df = spark.sql("""
        SELECT explode(array('home', 'away', 'HOME', 'football', NULL)) AS side,
            'H' AS home_team_abbr, 'V' AS visitor_team_abbr
    """)
    assert [row[0] for row in sides_df.select(team_of_side()).collect()] == list(
        "HVVVV"
    )


def test_nearest_player_treats_floating_point_error_as_tie(spark):
    players = expr("""array(
        named_struct('nfl_id', 2, 'x', 0.3d, 'y', 0d),
        named_struct('nfl_id', 1, 'x', 0.1d + 0.2d, 'y', 0d),
        named_struct('nfl_id', 0, 'x', 0.30001d, 'y', 0d)
    )""")
    origin = expr("named_struct('x', 0d, 'y', 0d)")
    assert (
        spark.range(1).select(nearest_player(origin, players)["nfl_id"]).first()[0] == 1
    )


def test_track_steps_pair_consecutive_frames(spark):
    x_positions = [(1, 0.0), (2, None), (2, None), (4, 1.0)]
    rows = [
        make_frame(2),
        *(make_frame(1, frame_id, x=x, y=0.0) for frame_id, x in x_positions),
    ]
    tracking_df = spark.createDataFrame(make_arrow_table("tracking", rows))
    for bridge, last_step_start in ((False, 2), (True, 1)):
        steps_df = get_track_steps(tracking_df, bridge=bridge).orderBy(
            "nfl_id", "frame_id"
        )
        actual = steps_df.select("start.frame_id", "end.frame_id", "copies").collect()
        assert actual == [
            (None, 1, 1),
            (1, 2, 2),
            (last_step_start, 4, 1),
            (None, 1, 1),
        ]
