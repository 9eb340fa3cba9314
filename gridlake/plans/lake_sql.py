"""SQL queries over the lake's tables."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans.staging import stage_lake
from gridlake.sinks.lake import create_scratch_lake
from gridlake.sources.season import Source, read_season

TEAM_UNITS_SQL = """
WITH appearances AS (
    SELECT 'lb_stats' AS table_name, team, game_id, nfl_id FROM lb_stats
    UNION ALL SELECT 'safeties_stats', team, game_id, nfl_id FROM safeties_stats
    UNION ALL SELECT 'cb_stats', team, game_id, nfl_id FROM cb_stats
    UNION ALL SELECT 'qb_stats', team, game_id, nfl_id FROM qb_stats
    UNION ALL SELECT 'te_stats', team, game_id, nfl_id FROM te_stats
    UNION ALL SELECT 'wr_stats', team, game_id, nfl_id FROM wr_stats
),
rostered AS (SELECT DISTINCT nfl_id, weight FROM roster)
SELECT
    table_name,
    team,
    count(*) AS player_plays,
    count(DISTINCT game_id) AS games,
    count(DISTINCT appearances.nfl_id) AS players,
    count(DISTINCT rostered.nfl_id) AS rostered_players,
    avg(weight) AS mean_weight
FROM appearances
LEFT JOIN rostered ON appearances.nfl_id = rostered.nfl_id
GROUP BY table_name, team
"""


def query_lake_sql(
    spark: SparkSession, source: Source, statement: str = TEAM_UNITS_SQL
) -> DataFrame:
    """Write the lake and query it. The default query reports each team unit's size and weight."""
    lake = create_scratch_lake(spark)
    lake.write_all(stage_lake(read_season(spark, source)))
    return lake.sql(statement, whole_tables=True)
