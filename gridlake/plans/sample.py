"""Small demo lake built from a deterministic sample of players."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, sha2

from gridlake.plans.staging import stage_lake
from gridlake.plans.summaries import stacked
from gridlake.sinks.lake import Lake, Tables, create_scratch_lake
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize
from gridlake.tables.positions import (
    DEFENSE_TABLES,
    QB_STATS,
    RECEIVER_TABLES,
    PositionTable,
)
from gridlake.tables.roster import ROSTER, deduplicate_players

DEMO_PLAYERS = 50


def sample_players(tables: Tables, num_players: int) -> Tables:
    """Filter each table to the ``num_players`` rostered players with the lowest SHA-256 ID hashes.

    Unlike random sampling, hashing selects the same players on any cluster and in any tool.
    """
    id_hash = sha2(col("nfl_id").cast("string"), 256)
    sample = materialize(
        deduplicate_players(tables[ROSTER]).orderBy(id_hash).limit(num_players),
        "sample",
    )
    return {name: df.join(sample, "nfl_id", "left_semi") for name, df in tables.items()}


def _count_rows_in(tables: Iterable[PositionTable]) -> Column:
    return count_if(col("table_name").isin([table.name for table in tables]))


def sample_fifty_players(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Write a lake with a sample of fifty players and return row counts per player."""
    lake = lake or create_scratch_lake(spark)
    lake.write_all(sample_players(stage_lake(read_season(spark, source)), DEMO_PLAYERS))
    return (
        stacked(lake.read_all())
        .groupBy("nfl_id")
        .agg(
            count_if(col("table_name") == ROSTER).alias("roster_rows"),
            _count_rows_in(DEFENSE_TABLES).alias("defense_rows"),
            _count_rows_in([QB_STATS]).alias("qb_rows"),
            _count_rows_in(RECEIVER_TABLES).alias("receiver_rows"),
        )
    )
