"""Record linkage for players and plays across sources, home/away sides and weeks."""

from gridlake.linkage.appearances import (
    home_and_away_players,
    home_players_across_weeks,
    player_game_bios,
    player_team_history,
)
from gridlake.linkage.identities import player_identity_clusters
from gridlake.linkage.names import (
    compare_name_and_id_links,
    fuzzy_roster_links,
    link_rosters_by_name,
)
from gridlake.linkage.play_sources import passer_id_crosswalk, reconcile_play_sources

__all__ = [
    "compare_name_and_id_links",
    "fuzzy_roster_links",
    "home_and_away_players",
    "home_players_across_weeks",
    "link_rosters_by_name",
    "passer_id_crosswalk",
    "player_game_bios",
    "player_identity_clusters",
    "player_team_history",
    "reconcile_play_sources",
]
