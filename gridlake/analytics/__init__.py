"""Player and team rankings, splits and ratings based on play participation."""

from gridlake.analytics.credits import reception_credits, sack_credits
from gridlake.analytics.defense import (
    blitz_outcomes,
    defender_on_off,
    defensive_lineups,
    pass_rush_efficiency,
    sack_leaders,
)
from gridlake.analytics.quarterbacks import (
    best_first_down_qbs,
    first_down_qb_accuracy,
    qb_completion_streaks,
    qb_situation_splits,
    qb_weekly_form,
)
from gridlake.analytics.ratings import adjusted_pass_rush_ratings, adjusted_player_yards
from gridlake.analytics.receivers import (
    best_receiver_colleges,
    blocking_tight_ends,
    qb_receiver_pairs,
    receiver_route_mix,
    route_running_tight_ends,
)
from gridlake.analytics.usage import (
    personnel_matchups,
    roster_physical_profile,
    snap_shares,
)

__all__ = [
    "adjusted_pass_rush_ratings",
    "adjusted_player_yards",
    "best_first_down_qbs",
    "best_receiver_colleges",
    "blitz_outcomes",
    "blocking_tight_ends",
    "defender_on_off",
    "defensive_lineups",
    "first_down_qb_accuracy",
    "pass_rush_efficiency",
    "personnel_matchups",
    "qb_completion_streaks",
    "qb_receiver_pairs",
    "qb_situation_splits",
    "qb_weekly_form",
    "receiver_route_mix",
    "reception_credits",
    "roster_physical_profile",
    "route_running_tight_ends",
    "sack_credits",
    "sack_leaders",
    "snap_shares",
]
