SELECT nfl_id, coalesce(down_label, 'all') AS down_label, coalesce(distance, 'all') AS distance,
    count(*) AS dropbacks, count(*) FILTER (pass_result = 'C') AS completions,
    count(*) FILTER (pass_result = 'IN') AS interceptions,
    count(*) FILTER (pass_result = 'S') AS sacks,
    coalesce(sum(offense_play_result), 0)::BIGINT AS yards
FROM (
    SELECT *, coalesce(down::VARCHAR, 'unknown') AS down_label,
        CASE WHEN yards_to_go <= 3 THEN 'short' WHEN yards_to_go <= 7 THEN 'medium'
            WHEN yards_to_go > 7 THEN 'long' ELSE 'unknown' END AS distance
    FROM player_plays WHERE position = 'QB' AND pass_result IN ('C', 'I', 'IN', 'S')
) dropbacks
GROUP BY nfl_id, ROLLUP (dropbacks.down_label, dropbacks.distance)
