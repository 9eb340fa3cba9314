WITH counts AS (
    SELECT week, grouping(week) = 1 AS is_total, count(*) AS raw_rows,
        count(DISTINCT [nfl_id]) AS distinct_ids,
        count(DISTINCT (game_id, nfl_id)) AS player_games,
        count(DISTINCT (game_id, nfl_id)) FILTER (nfl_id IS NOT NULL) AS player_games_without_ball
    FROM tracking LEFT JOIN games USING (game_id) GROUP BY ROLLUP (week)
)
SELECT if(is_total, 'all', 'week ' || week) AS scope, * EXCLUDE (week, is_total)
FROM counts WHERE is_total OR week IS NOT NULL
