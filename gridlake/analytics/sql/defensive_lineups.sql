SELECT team,
    (row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, lineup))::INT AS lineup_rank,
    lineup, count(*) AS plays, count(*) FILTER (pass_result IN ('I', 'S', 'IN')) AS stops,
    coalesce(sum(offense_play_result), 0)::BIGINT AS yards_allowed
FROM (
    SELECT team, game_id, play_id, pass_result, offense_play_result,
        list(nfl_id ORDER BY nfl_id) AS lineup
    FROM defender_plays GROUP BY ALL
) GROUP BY team, lineup
QUALIFY lineup_rank <= 5
