"""A synthetic two-game season, small enough to compute every expected result by hand.

Player 2 is traded from AAA to BBB, player 8 has no biography, players 9 to 11 never play at home,
player 11 has no position group and player 4's birth date cannot be parsed. Play 75 occurs in both
games, play 999 is missing from the plays table, and one tracked game is not in the schedule.
"""

import json

from tests import plain_readers
from tests.builders import KICKOFF, make_landing_rows

FIRST_GAME = 2018090600
SECOND_GAME_ID = 2018091300

GAMES_CSV = """\
gameId,homeTeamAbbr,visitorTeamAbbr,week
2018090600,AAA,BBB,1
2018091300,BBB,AAA,2
"""

PLAYS_CSV = """\
gameId,playId,playDescription,down,yardsToGo,playType,personnelO,passResult,offensePlayResult
2018090600,75,"short left, ""quick"" throw",1,10,play_type_pass,"1 RB, 1 TE",C,12
2018090600,90,incomplete,1,10,play_type_pass,"1 RB, 1 TE",I,0
2018090600,110,sacked,2,10,play_type_sack,"1 RB, 1 TE",S,-7
2018090600,130,complete but not typed as a pass,1,10,play_type_unknown,"1 RB, 1 TE",C,5
2018090600,150,incomplete,2,8,play_type_pass,"1 RB, 1 TE",I,0
2018091300,75,deep right,1,10,play_type_pass,"1 RB, 1 TE",C,30
2018091300,95,intercepted,3,4,play_type_pass,"1 RB, 1 TE",IN,0
2018091300,120,sacked,1,10,play_type_sack,"1 RB, 1 TE",S,-4
2018091300,140,penalty,2,14,play_type_unknown,NA,,0
"""

WEEK_1_CSV = """\
gameId,playId,frameId,nflId,displayName,jerseyNumber,position,team,playDirection,route
2018090600,75,1,1,Al Ash,12,QB,home,left,
2018090600,75,2,1,Al Ash,12,QB,home,left,
2018090600,75,1,2,Bo Birch,81,WR,home,left,SLANT
2018090600,75,2,2,Bo Birch,81,WR,home,left,SLANT
2018090600,75,1,3,Cy Cedar,87,TE,home,left,
2018090600,75,1,9,Ike Ivy,55,MLB,away,left,
2018090600,75,1,,Football,,,football,left,
2018090600,75,2,,Football,,,football,left,
2018090600,90,1,1,Al Ash,12,QB,home,left,
2018090600,90,1,9,Ike Ivy,55,MLB,away,left,
2018090600,90,1,11,Kit Kale,29,DB,away,left,
2018090600,110,1,1,Al Ash,12,QB,home,left,
2018090600,110,1,9,Ike Ivy,55,MLB,away,left,
2018090600,110,1,10,Jo Juniper,31,FS,away,left,
2018090600,130,1,1,Al Ash,12,QB,home,left,
2018090600,130,1,2,Bo Birch,81,WR,home,left,OUT
2018090600,150,1,6,Fin Fir,7,QB,away,right,
2018090600,150,1,4,Di Dogwood,52,OLB,home,right,
2018090600,150,1,5,Ed Elm,24,CB,home,right,
"""

WEEK_2_CSV = """\
gameId,playId,frameId,nflId,displayName,jerseyNumber,position,team,playDirection,route
2018091300,75,1,6,Fin Fir,7,QB,home,right,
2018091300,75,1,7,Gus Gum,11,WR,home,right,GO
2018091300,75,1,2,Bo Birch,18,WR,home,right,POST
2018091300,75,1,8,Hal Hazel,85,TE,home,right,FLAT
2018091300,75,1,5,Ed Elm,24,CB,away,right,
2018091300,95,1,6,Fin Fir,7,QB,home,right,
2018091300,95,1,5,Ed Elm,24,CB,away,right,
2018091300,120,1,6,Fin Fir,7,QB,home,right,
2018091300,120,1,4,Di Dogwood,52,OLB,away,right,
2018091300,140,1,6,Fin Fir,7,QB,home,right,
2018091300,999,1,6,Fin Fir,7,QB,home,right,
2018999900,75,1,6,Fin Fir,7,QB,home,right,
"""

PLAYERS_CSV = """\
nflId,height,weight,birthDate,collegeName,displayName
1,6-2,220,1990-01-15,North,Al Ash
2,5-11,190,03/04/1991,North,Bo Birch
3,75,250,1992-07-30,South,Cy Cedar
4,5-10,235,3/4/1991,South,Di Dogwood
5,71,185,12/31/1993,East,Ed Elm
6,6-0,215,1989-05-05,East,Fin Fir
7,72,195,1994-02-28,South,Gus Gum
8,6-6,255,1993-09-09,West,Hal Hazel
9,73,240,1991-11-11,West,Ike Ivy
10,70,200,1995-06-01,North,Jo Juniper
11,69,188,1996-08-20,North,Kit Kale
"""

BIO_PLAYER_IDS = (
    "alash/1 bobirch/2 cycedar/3 didogwood/4 edelm/5 finfir/6 gusgum/7 ikeivy/9".split()
)
BIOS = [
    {"Player_Id": key, "High_School": f"H{key[-1]}", "Birth_Place": f"P{key[-1]}"}
    for key in BIO_PLAYER_IDS
]

SOURCE_FILES = {
    "season/games.csv": GAMES_CSV,
    "season/plays.csv": PLAYS_CSV,
    "season/week1.csv": WEEK_1_CSV,
    "season/week2.csv": WEEK_2_CSV,
    "season/players.csv": PLAYERS_CSV,
    "scraped/Basic_Stats.json": json.dumps(BIOS, indent=2),
}

TABLE_ROW_COUNTS = {
    "roster": 7,
    "lb_stats": 4,
    "safeties_stats": 1,
    "cb_stats": 2,
    "qb_stats": 9,
    "te_stats": 2,
    "wr_stats": 3,
}


def tables() -> dict[str, list[dict]]:
    """Parse the season's raw files into source tables."""
    parsed_tables = plain_readers.read_tables(SOURCE_FILES)
    timestamps = {"frame_time": KICKOFF, "delivered_at": KICKOFF}
    return {
        **parsed_tables,
        "tracking": [row | timestamps for row in parsed_tables["tracking"]],
        "games": [
            row | {"game_date": KICKOFF.date()} for row in parsed_tables["games"]
        ],
        "landing_files": make_landing_rows(SOURCE_FILES),
    }
