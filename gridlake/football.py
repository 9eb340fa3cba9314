"""Key columns and codes shared by the source tables."""

PLAY_KEY = ["game_id", "play_id"]
# A track is the path of one player, or of the ball (a null nfl_id), through one play.
TRACK_KEY = [*PLAY_KEY, "nfl_id"]
# Deduplication key for tracking rows.
FRAME_KEY = [*TRACK_KEY, "frame_id"]
# Identifies one frame of a play. Sorting by these columns orders the season chronologically.
INSTANT_KEY = [*PLAY_KEY, "frame_id"]

# Values of a tracking row's side.
HOME = "home"
AWAY = "away"

# Position codes by group.
LINEBACKERS = ["OLB", "ILB", "MLB", "LB"]
SAFETIES = ["SS", "FS"]
CORNERBACKS = ["CB"]
DEFENDERS = LINEBACKERS + SAFETIES + CORNERBACKS
# Defensive back codes that are too generic to assign to a group.
UNGROUPED_BACKS = ["DB", "S"]
QUARTERBACK = "QB"
TIGHT_END = "TE"
WIDE_RECEIVER = "WR"
RECEIVERS = [TIGHT_END, WIDE_RECEIVER]

# Values of pass_result.
COMPLETE = "C"
INCOMPLETE = "I"
SACK = "S"
INTERCEPTED = "IN"
STOPS = [INCOMPLETE, SACK, INTERCEPTED]
ATTEMPTS = [COMPLETE, INCOMPLETE, INTERCEPTED]
DROPBACKS = [*ATTEMPTS, SACK]

# The play_type of a thrown pass.
PASS_PLAY = "play_type_pass"

# Values of a tracking row's event.
SNAP_EVENT = "ball_snap"
THROW_EVENT = "pass_forward"
ARRIVAL_EVENT = "pass_arrived"
SACK_EVENT = "qb_sack"

# Placeholder for a route that the annotators could not classify.
UNDEFINED_ROUTE = "undefined"

FIELD_WIDTH_YARDS = 53.3
