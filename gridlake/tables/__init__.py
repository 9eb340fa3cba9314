"""Transformations that build the lake tables from the source tables, with no I/O."""

from gridlake.tables.participation import build_participation
from gridlake.tables.roster import (
    build_roster_base,
    clean_player_attributes,
    full_roster,
)

__all__ = [
    "build_participation",
    "build_roster_base",
    "clean_player_attributes",
    "full_roster",
]
