"""Frame-by-frame analyses of player movement."""

from gridlake.movement.matchups import (
    coverage_assignments,
    nearest_defender_results,
    receiver_separation,
)
from gridlake.movement.paths import (
    field_heatmap,
    fill_missing_frames,
    player_play_movement,
    similar_routes,
)

__all__ = [
    "coverage_assignments",
    "field_heatmap",
    "fill_missing_frames",
    "nearest_defender_results",
    "player_play_movement",
    "receiver_separation",
    "similar_routes",
]
