"""Predefined player and college leaderboards, computed only from the lake's stored tables."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridlake.analytics.defense import rank_sack_presence
from gridlake.analytics.quarterbacks import (
    rank_first_down_accuracy,
    rank_first_down_yards,
)
from gridlake.analytics.receivers import (
    rank_blockers,
    rank_colleges,
    rank_route_runners,
)
from gridlake.operators.reduce import union_all
from gridlake.plans.staging import stage_lake
from gridlake.session import run_concurrently
from gridlake.sinks.lake import Lake, create_scratch_lake
from gridlake.sources.season import Source, read_season
from gridlake.tables.positions import (
    DEFENSE_TABLES,
    QB_STATS,
    TE_STATS,
    WR_STATS,
    PositionTable,
)
from gridlake.tables.roster import ROSTER


class LeaderboardQuery(NamedTuple):
    """A ranking function applied to the rows of ``tables`` and the roster, and its measure."""

    rank: Callable[[DataFrame, DataFrame], DataFrame]
    tables: Iterable[PositionTable]
    measure: str


LEADERBOARD_QUERIES = {
    "best_first_down_qbs": LeaderboardQuery(
        rank_first_down_yards, [QB_STATS], "total_yards"
    ),
    "first_down_qb_accuracy": LeaderboardQuery(
        rank_first_down_accuracy, [QB_STATS], "completion_rate"
    ),
    "blocking_tight_ends": LeaderboardQuery(
        rank_blockers, [TE_STATS], "blocking_plays"
    ),
    "route_running_tight_ends": LeaderboardQuery(
        rank_route_runners, [TE_STATS], "route_plays"
    ),
    "sack_leaders": LeaderboardQuery(
        lambda df, roster: rank_sack_presence([df], roster),
        DEFENSE_TABLES,
        "sack_plays",
    ),
    "best_receiver_colleges": LeaderboardQuery(
        rank_colleges, [WR_STATS], "total_yards"
    ),
}


def build_leaderboards(
    lake: Lake, query_names: Iterable[str] = LEADERBOARD_QUERIES
) -> DataFrame:
    """Return the full ranking per ``question``: ``rank``, ``nfl_id``, ``name`` and ``measure``.

    ``nfl_id`` is null for colleges. Only the tables the queries need are read, once each.
    """
    queries = {name: LEADERBOARD_QUERIES[name] for name in query_names}
    lake_tables = lake.copy_all(
        {ROSTER, *(table.name for query in queries.values() for table in query.tables)}
    )

    def build_ranking(name: str) -> DataFrame:
        rank_fn, tables, measure = queries[name]
        ranked = rank_fn(
            union_all(lake_tables[table.name] for table in tables), lake_tables[ROSTER]
        )
        has_player_id = "nfl_id" in ranked.columns
        return ranked.select(
            lit(name).alias("question"),
            "rank",
            (col("nfl_id") if has_player_id else lit(None).cast("bigint")).alias(
                "nfl_id"
            ),
            col("display_name" if has_player_id else "college_name").alias("name"),
            col(measure).cast("double").alias("measure"),
        )

    return union_all(run_concurrently(lake.spark, build_ranking, queries))


def lake_leaderboards(spark: SparkSession, source: Source) -> DataFrame:
    """Write the lake and compute all leaderboards from it with :func:`build_leaderboards`."""
    lake = create_scratch_lake(spark)
    lake.write_all(stage_lake(read_season(spark, source)))
    return build_leaderboards(lake)
