SELECT game_id, play_id, snap_time, frame_time AS end_time, event AS end_event,
    (epoch_us(frame_time) - epoch_us(snap_time)) / 1e6 AS seconds
FROM tracking JOIN (
    SELECT game_id, play_id, min(frame_time) AS snap_time
    FROM tracking WHERE event = 'ball_snap' GROUP BY ALL
) USING (game_id, play_id)
WHERE event IN ('pass_forward', 'qb_sack') AND seconds > 0 AND seconds <= 30
QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY frame_time, event) = 1
