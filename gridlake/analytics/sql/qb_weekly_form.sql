SELECT *, (sum(yards) OVER to_date)::BIGINT AS season_yards,
    sum(completions) OVER recent / sum(attempts) OVER recent AS recent_completion_rate,
    rank() OVER (PARTITION BY week ORDER BY yards DESC) AS week_rank
FROM (
    SELECT nfl_id, week, count(*) AS attempts, count(*) FILTER (pass_result = 'C') AS completions,
        coalesce(sum(offense_play_result), 0)::BIGINT AS yards
    FROM player_plays WHERE position = 'QB' AND pass_result IN ('C', 'I', 'IN') GROUP BY ALL
)
WINDOW to_date AS (PARTITION BY nfl_id ORDER BY week),
    recent AS (PARTITION BY nfl_id ORDER BY week RANGE 3 PRECEDING)
