SELECT nfl_id, display_name, position, team, jersey_number, game_id, frame_time AS last_seen,
    min(month) OVER (PARTITION BY nfl_id) AS inserted_month, month AS updated_month
FROM (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(delivered_at)))::DATE AS month
    FROM scheduled_frames WHERE nfl_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY nfl_id ORDER BY frame_time DESC, game_id DESC, play_id DESC, frame_id DESC
) = 1
