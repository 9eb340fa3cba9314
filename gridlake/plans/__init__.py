"""Batch jobs that build, validate, refresh and query the lake."""

from gridlake.plans.archive import archive_tracking_frames
from gridlake.plans.changes import export_lake_changes
from gridlake.plans.conversion import convert_landing_files
from gridlake.plans.current_roster import upsert_current_roster
from gridlake.plans.daily import refresh_lake_from_files
from gridlake.plans.lake_sql import query_lake_sql
from gridlake.plans.leaderboards import lake_leaderboards
from gridlake.plans.refresh import refresh_lake
from gridlake.plans.sample import sample_fifty_players

__all__ = [
    "archive_tracking_frames",
    "convert_landing_files",
    "export_lake_changes",
    "lake_leaderboards",
    "query_lake_sql",
    "refresh_lake",
    "refresh_lake_from_files",
    "sample_fifty_players",
    "upsert_current_roster",
]
