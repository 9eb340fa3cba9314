"""Resumable build that skips completed tables when restarted after a crash."""

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridlake.operators.reduce import union_all
from gridlake.plans.build import publish
from gridlake.plans.staging import stage_lake, stage_position_tables, stage_roster
from gridlake.plans.summaries import SIZE_COLUMNS, table_sizes
from gridlake.sinks.lake import TABLE_NAMES, CompletionRecord, Lake, Tables
from gridlake.sources.season import Season, input_version, read_season
from gridlake.tables.positions import POSITION_TABLES
from gridlake.tables.roster import ROSTER


def _stage_missing_tables(season: Season, completed: Container[str]) -> Tables:
    position_tables = [
        table for table in POSITION_TABLES if table.name not in completed
    ]
    if ROSTER in completed:
        return stage_position_tables(season, position_tables) if position_tables else {}
    return (
        stage_lake(season, position_tables) if position_tables else stage_roster(season)
    )


def resume_build(input_dir: str, lake: Lake, validate: bool = True) -> list[str]:
    """Write the tables that are not yet complete for this input and return their names.

    A table is skipped only if it was completed from the same input files, so a restart never
    mixes two versions of the data. Each table records the number of the run that completed it.
    If ``validate`` is true, the missing tables must pass the quality checks before being written.
    """
    version = input_version(lake.spark, input_dir)
    records = {name: lake.completion(name) for name in TABLE_NAMES}
    completed_runs = {
        name: record.run
        for name, record in records.items()
        if record is not None and record.input_version == version
    }
    pending_tables = _stage_missing_tables(
        read_season(lake.spark, input_dir), completed_runs
    )
    completion = CompletionRecord(max(completed_runs.values(), default=0) + 1, version)
    if validate and pending_tables:
        publish(pending_tables, lake, completion=completion)
    else:
        lake.write_all(pending_tables, completion)
    return list(pending_tables)


def build_completion_report(lake: Lake) -> DataFrame:
    """Return each stored table's row and player counts, and the run that completed it."""
    return union_all(
        table_sizes({name: df}).select(
            "table_name",
            "row_count",
            "players",
            lit(lake.completion(name).run).alias("completed_by_run"),
        )
        for name, df in lake.scan_all(columns=SIZE_COLUMNS).items()
    )
