SELECT nfl_id, display_name, completions, total_yards, longest,
    row_number() OVER (ORDER BY total_yards DESC NULLS LAST, nfl_id) AS rank
FROM (
    SELECT nfl_id, count(*) AS completions, sum(offense_play_result)::BIGINT AS total_yards,
        max(offense_play_result) AS longest
    FROM player_plays WHERE position = 'QB' AND down = 1 AND pass_result = 'C' GROUP BY nfl_id
) LEFT JOIN roster_names USING (nfl_id)
