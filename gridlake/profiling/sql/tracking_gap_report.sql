SELECT game_id, play_id, count(DISTINCT [nfl_id]) AS tracks,
    sum(copies - 1)::BIGINT AS repeated_rows,
    coalesce(sum(gap), 0)::BIGINT AS missing_frames, coalesce(max(gap), 0)::BIGINT AS longest_gap,
    count(*) FILTER (x IS NULL OR y IS NULL) AS unlocated_rows,
    count(*) FILTER (gap = 0 AND yards > 10 AND nfl_id IS NOT NULL) AS jumps
FROM (
    SELECT *, frame_id - lag(frame_id) OVER track - 1 AS gap,
        sqrt((x - lag(x) OVER track) ^ 2 + (y - lag(y) OVER track) ^ 2) AS yards
    FROM (SELECT *, count(*) AS copies FROM tracking GROUP BY ALL)
    WINDOW track AS (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id)
) GROUP BY ALL
