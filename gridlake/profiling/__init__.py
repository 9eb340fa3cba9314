"""Data profiling and quality reports for the source tables."""

from gridlake.profiling.browse import lookup_play_frames, preview_sack_plays
from gridlake.profiling.columns import profile_columns
from gridlake.profiling.estimates import (
    approx_heavy_keys,
    approx_speed_quantiles,
    approx_weekly_reach,
)
from gridlake.profiling.faults import frame_label_conflicts, tracking_gap_report
from gridlake.profiling.losses import (
    cleaning_funnel,
    orphan_key_report,
    position_coverage,
)

__all__ = [
    "approx_heavy_keys",
    "approx_speed_quantiles",
    "approx_weekly_reach",
    "cleaning_funnel",
    "frame_label_conflicts",
    "lookup_play_frames",
    "orphan_key_report",
    "position_coverage",
    "preview_sack_plays",
    "profile_columns",
    "tracking_gap_report",
]
