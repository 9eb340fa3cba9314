"""Source table schemas, defined as mappings from column name to SQL type."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

TRACKING = {
    "game_id": "bigint",
    "play_id": "bigint",
    "nfl_id": "bigint",
    "frame_id": "int",
    "frame_time": "timestamp",
    "display_name": "string",
    "jersey_number": "int",
    "position": "string",
    "team": "string",
    "play_direction": "string",
    "route": "string",
    "x": "double",
    "y": "double",
    "speed": "double",
    "event": "string",
    "delivered_at": "timestamp",
}

GAMES = {
    "game_id": "bigint",
    "game_date": "date",
    "home_team_abbr": "string",
    "visitor_team_abbr": "string",
    "week": "int",
}

PLAYS = {
    "game_id": "bigint",
    "play_id": "bigint",
    "play_description": "string",
    "quarter": "int",
    "down": "int",
    "yards_to_go": "int",
    "possession_team": "string",
    "play_type": "string",
    "absolute_yardline": "int",
    "offense_formation": "string",
    "personnel_o": "string",
    "defenders_in_the_box": "int",
    "number_of_pass_rushers": "int",
    "personnel_d": "string",
    "type_dropback": "string",
    "pass_result": "string",
    "offense_play_result": "int",
}

PLAYERS = {
    "nfl_id": "bigint",
    "display_name": "string",
    "position": "string",
    "height": "string",
    "weight": "int",
    "birth_date": "string",
    "college_name": "string",
}

BIOS = {
    "player_id": "string",
    "name": "string",
    "number": "string",
    "position": "string",
    "current_team": "string",
    "current_status": "string",
    "college": "string",
    "high_school": "string",
    "high_school_location": "string",
    "birth_place": "string",
    "birthday": "string",
}

SEASON_ROSTER = {
    "gsis_id": "string",
    "full_player_name": "string",
    "team": "string",
    "position": "string",
}

PLAY_BY_PLAY = {
    "game_id": "bigint",
    "play_id": "bigint",
    "game_date": "string",
    "play_type": "string",
    "passer_player_id": "string",
    "passer_player_name": "string",
    "yards_gained": "int",
}

TEAMS = {"team_abbr": "string", "team_name": "string"}

LANDING_FILES = {"file_path": "string", "content": "string"}

SOURCE_SCHEMAS = {
    "tracking": TRACKING,
    "games": GAMES,
    "plays": PLAYS,
    "players": PLAYERS,
    "bios": BIOS,
    "season_roster": SEASON_ROSTER,
    "play_by_play": PLAY_BY_PLAY,
    "teams": TEAMS,
    "landing_files": LANDING_FILES,
}

LAKE_INPUTS = ("tracking", "games", "plays", "players", "bios")


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def omit_columns(schema: Schema, names: Iterable[str]) -> Schema:
    """Return ``schema`` without the named columns."""
    excluded = set(names)
    return {name: sql_type for name, sql_type in schema.items() if name not in excluded}
