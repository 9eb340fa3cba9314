"""Column expressions for game, play and player data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, regexp_extract, when

from gridlake.football import COMPLETE, HOME, PASS_PLAY


def team_of_side() -> Column:
    """Return the home team if ``side`` is ``home``, else the visiting team (including for null)."""
    return when(col("side") == HOME, col("home_team_abbr")).otherwise(
        col("visitor_team_abbr")
    )


def defending_team() -> Column:
    """Return the opponent of ``possession_team``, or null if it matches neither team."""
    offense = col("possession_team")
    home = col("home_team_abbr")
    visitor = col("visitor_team_abbr")
    return when(offense == home, visitor).when(offense == visitor, home)


def has_position(*positions: str) -> Column:
    """Check whether ``position`` is one of the given codes."""
    return col("position").isin(*positions)


def has_result(*results: str) -> Column:
    """Check whether ``pass_result`` is one of the given codes."""
    return col("pass_result").isin(*results)


def is_completed_pass() -> Column:
    """Check whether the play is a pass play that resulted in a completion."""
    return (col("play_type") == PASS_PLAY) & has_result(COMPLETE)


def count_results(*results: str) -> Column:
    """Return an aggregate that counts rows with one of the given pass results."""
    return count_if(has_result(*results))


def yards_or_zero() -> Column:
    """Return the yards gained on a play, defaulting to 0 when null."""
    return coalesce("offense_play_result", lit(0))


def personnel_count(personnel: Column, code: str) -> Column:
    """Extract the count for ``code`` from a string like ``1 RB, 1 TE, 3WR``, or 0 if absent."""
    pattern = rf"(?:\A|,) *(\d{{1,2}}) *\Q{code}\E *(?:,|\z)"
    return coalesce(regexp_extract(personnel, pattern, 1).try_cast("int"), lit(0))
