WITH at_arrival AS (SELECT * FROM located_frames WHERE frame_id = arrival_frame),
charges AS (
    SELECT game_id, play_id, d.nfl_id, sqrt((ball.x - d.x) ^ 2 + (ball.y - d.y) ^ 2) AS yards
    FROM at_arrival ball JOIN at_arrival d USING (game_id, play_id)
    WHERE ball.nfl_id IS NULL AND d.nfl_id IS NOT NULL AND d.position IN (FROM defender_positions)
    QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY round(yards, 6), d.nfl_id) = 1
)
SELECT nfl_id, count(*) AS targets, count(*) FILTER (pass_result = 'C') AS completions,
    count(*) FILTER (pass_result = 'IN') AS interceptions,
    coalesce(sum(offense_play_result) FILTER (pass_result = 'C'), 0)::BIGINT AS yards_allowed,
    avg(yards) AS mean_distance
FROM charges JOIN plays USING (game_id, play_id)
WHERE pass_result IN ('C', 'I', 'IN') GROUP BY nfl_id
