"""Read source tables from Parquet or from raw CSV and JSON files."""

from gridlake.sources.audit import audit_landing_files
from gridlake.sources.ingest import (
    ingest_bio_documents,
    ingest_game_files,
    ingest_play_files,
    ingest_player_files,
    ingest_tracking_files,
)

__all__ = [
    "audit_landing_files",
    "ingest_bio_documents",
    "ingest_game_files",
    "ingest_play_files",
    "ingest_player_files",
    "ingest_tracking_files",
]
