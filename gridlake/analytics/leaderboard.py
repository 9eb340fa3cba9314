"""Shared helper for building player leaderboards."""

from pyspark.sql import DataFrame

from gridlake.operators.numbering import with_rank
from gridlake.tables.roster import deduplicate_players


def build_leaderboard(
    totals: DataFrame, roster: DataFrame, metric: str, top: int | None
) -> DataFrame:
    """Join display names to player totals and rank them. Unrostered players get a null name."""
    metric_cols = [name for name in totals.columns if name != "nfl_id"]
    joined = totals.join(deduplicate_players(roster, "display_name"), "nfl_id", "left")
    return with_rank(
        joined.select("nfl_id", "display_name", *metric_cols), metric, "nfl_id", top
    )
