WITH steps AS (
    SELECT game_id, play_id, nfl_id, frame_id - lag(frame_id) OVER track AS frames_apart,
        sqrt((x - lag(x) OVER track) ^ 2 + (y - lag(y) OVER track) ^ 2) AS yards
    FROM located_frames WINDOW track AS (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id)
),
distances AS (
    SELECT game_id, play_id, nfl_id, sum(yards) AS yards
    FROM steps WHERE yards <= 10 * frames_apart GROUP BY ALL
)
SELECT game_id, play_id, nfl_id, count(*) AS frames,
    (epoch_us(max(frame_time)) - epoch_us(min(frame_time))) / 1e6 AS seconds,
    max(speed) AS top_speed, coalesce(max(yards), 0) AS distance
FROM frames LEFT JOIN distances USING (game_id, play_id, nfl_id)
WHERE nfl_id IS NOT NULL GROUP BY ALL
