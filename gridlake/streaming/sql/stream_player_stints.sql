WITH pauses AS (
    SELECT *, epoch_us(frame_time) - epoch_us(lag(frame_time) OVER in_order) > 180e6 AS rested
    FROM frames WHERE nfl_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY game_id, nfl_id ORDER BY frame_time)
)
SELECT game_id, nfl_id, min(frame_time) AS stint_start, max(frame_time) AS stint_end,
    count(*) AS frames, count(DISTINCT play_id) AS plays
FROM (
    SELECT *,
        count(*) FILTER (rested) OVER (PARTITION BY game_id, nfl_id ORDER BY frame_time) AS stint
    FROM pauses
) GROUP BY game_id, nfl_id, stint
