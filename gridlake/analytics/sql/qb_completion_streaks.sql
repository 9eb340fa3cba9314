WITH attempts AS (
    SELECT *, row_number() OVER career AS attempt,
        count(*) FILTER (pass_result <> 'C') OVER career AS misses
    FROM player_plays WHERE position = 'QB' AND pass_result IN ('C', 'I', 'IN')
    WINDOW career AS (PARTITION BY nfl_id ORDER BY game_date, game_id, play_id)
)
SELECT nfl_id, count(*) OVER (PARTITION BY nfl_id) AS streaks, count(*) AS longest,
    arg_min(game_id, attempt) AS start_game_id, arg_min(play_id, attempt) AS start_play_id,
    arg_max(game_id, attempt) AS end_game_id, arg_max(play_id, attempt) AS end_play_id
FROM attempts WHERE pass_result = 'C' GROUP BY nfl_id, misses
QUALIFY row_number() OVER (PARTITION BY nfl_id ORDER BY count(*) DESC, misses) = 1
