"""Link records by player name across sources that have no common ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from gridlake.functions.identity import linked_id, name_key, name_slug
from gridlake.operators.edit_distance import edit_distance_join
from gridlake.operators.joins import skew_join_aggregate
from gridlake.operators.reduce import first_per_key
from gridlake.sources.season import Season, Source, read_season

ACTIVE_STATUS = "Active"
MAX_NAME_EDITS = 3

TEAM_NAME_JOIN_KEY = ["team_name", "name_key"]


def roster_with_join_keys(season: Season) -> DataFrame:
    """Return the season roster with ``name_key`` and ``team_name`` (null for unknown teams)."""
    teams = season.teams.withColumnRenamed("team_abbr", "team")
    return season.season_roster.join(teams, "team", "left").withColumn(
        "name_key", name_key(col("full_player_name"))
    )


def bios_with_join_keys(season: Season) -> DataFrame:
    """Return bios with ``name_key`` and ``team_name``, matching :func:`roster_with_join_keys`."""
    return season.bios.withColumns(
        {"name_key": name_slug(col("player_id")), "team_name": col("current_team")}
    )


def link_rosters_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Join the season roster to active players' bios on name and team.

    Teammates with the same name are indistinguishable, so they match many-to-many.
    """
    season = read_season(spark, source)
    active_bios = (
        bios_with_join_keys(season)
        .filter(col("current_status") == ACTIVE_STATUS)
        .withColumnsRenamed({"position": "bio_position", "number": "jersey_text"})
    )
    return (
        roster_with_join_keys(season)
        .join(active_bios, TEAM_NAME_JOIN_KEY)
        .select(
            "name_key",
            "gsis_id",
            "full_player_name",
            "position",
            "team",
            "player_id",
            "bio_position",
            "jersey_text",
        )
    )


def compare_name_and_id_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count each player's bio matches by name, by ID and by both, to validate name matching.

    Bios are aggregated before the join, so common names do not cause fan-out.
    """
    season = read_season(spark, source)
    bio_keys = (
        bios_with_join_keys(season)
        .select("player_id", "name_key", linked_id(col("player_id")).alias("nfl_id"))
        .distinct()
    )
    join_keys_by_metric = {
        "name_matches": ["name_key"],
        "id_matches": ["nfl_id"],
        "both_matches": ["nfl_id", "name_key"],
    }
    counts = season.players.select(
        "nfl_id", name_key(col("display_name")).alias("name_key")
    )
    for metric, join_keys in join_keys_by_metric.items():
        matches = bio_keys.groupBy(join_keys).agg(count("*").alias(metric))
        counts = skew_join_aggregate(counts, matches, join_keys, "left")
    return counts.fillna(0, subset=list(join_keys_by_metric))


def fuzzy_roster_links(
    spark: SparkSession, source: Source, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Fuzzy-match each roster name to the closest bio on its team, within ``max_edits`` edits.

    ``tied`` is the number of bios at the minimum edit distance, or 0 if there is no match.
    """
    season = read_season(spark, source)
    roster_cols = ["gsis_id", "team", "full_player_name"]
    names = (
        roster_with_join_keys(season)
        .dropna(subset=roster_cols)
        .select(*roster_cols, *TEAM_NAME_JOIN_KEY)
        .distinct()
    )
    bio_slugs = (
        bios_with_join_keys(season)
        .groupBy("team_name", col("name_key").alias("slug"))
        .agg(
            F.min("player_id").alias("player_id"),
            count_distinct("player_id").alias("bios"),
        )
    )
    matches_by_distance = (
        edit_distance_join(
            names, bio_slugs, "name_key", "slug", max_edits, within=["team_name"]
        )
        .join(bio_slugs, ["team_name", "slug"])
        .groupBy(*TEAM_NAME_JOIN_KEY, "distance")
        .agg(F.min("player_id").alias("player_id"), F.sum("bios").alias("tied"))
    )
    best_matches = first_per_key(matches_by_distance, TEAM_NAME_JOIN_KEY, ["distance"])
    return (
        skew_join_aggregate(names, best_matches, TEAM_NAME_JOIN_KEY, "left")
        .select(*roster_cols, "player_id", "distance", "tied")
        .fillna({"tied": 0})
    )
