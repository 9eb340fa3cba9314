"""Entity resolution for player records across all sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit

from gridlake.functions.identity import linked_id
from gridlake.linkage.names import (
    TEAM_NAME_JOIN_KEY,
    bios_with_join_keys,
    roster_with_join_keys,
)
from gridlake.operators.components import connected_components
from gridlake.operators.joins import skew_join_aggregate
from gridlake.operators.reduce import union_all
from gridlake.sources.season import Season, Source, read_season

_PLAYERS = "players:"
_BIOS = "bios:"
_ROSTER = "roster:"


def _record(source_prefix: str, id_column: str) -> Column:
    return concat(lit(source_prefix), col(id_column).cast("string")).alias("record_id")


def _link_by_id(season: Season) -> DataFrame:
    return (
        season.bios.withColumn("nfl_id", linked_id(col("player_id")))
        .join(season.players, "nfl_id", "left_semi")
        .select(
            _record(_BIOS, "player_id"), _record(_PLAYERS, "nfl_id").alias("linked_to")
        )
    )


def _link_by_name(season: Season) -> DataFrame:
    """Link each record to one record with the same name and team in the other source.

    This produces the same connected components as linking every matching pair.
    """
    bios = bios_with_join_keys(season).select(
        *TEAM_NAME_JOIN_KEY, _record(_BIOS, "player_id")
    )
    roster = roster_with_join_keys(season).select(
        *TEAM_NAME_JOIN_KEY, _record(_ROSTER, "gsis_id")
    )

    def build_edges(left: DataFrame, right: DataFrame) -> DataFrame:
        targets = right.groupBy(*TEAM_NAME_JOIN_KEY).agg(
            F.min("record_id").alias("linked_to")
        )
        return skew_join_aggregate(left, targets, TEAM_NAME_JOIN_KEY).drop(
            *TEAM_NAME_JOIN_KEY
        )

    return build_edges(bios, roster).unionByName(build_edges(roster, bios))


def player_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster records that are connected by ID or by name within a team.

    A cluster with ``player_records`` > 1 has merged players who share a name and needs review.
    """
    season = read_season(spark, source)
    records = union_all(
        [
            season.players.select(_record(_PLAYERS, "nfl_id")),
            season.bios.select(_record(_BIOS, "player_id")),
            season.season_roster.select(_record(_ROSTER, "gsis_id")),
        ]
    )
    components = connected_components(
        _link_by_id(season).unionByName(_link_by_name(season))
    )
    clustered_records = (
        records.dropna()
        .distinct()
        .join(components, col("record_id") == col("node"), "left")
        .select("record_id", coalesce("component", "record_id").alias("cluster_id"))
    )
    cluster_sizes = clustered_records.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        count_if(col("record_id").startswith(_PLAYERS)).alias("player_records"),
    )
    return skew_join_aggregate(clustered_records, cluster_sizes, ["cluster_id"]).select(
        "record_id", "cluster_id", "cluster_size", "player_records"
    )
