SELECT nfl_id, display_name, attempts, completions, completions / attempts AS completion_rate,
    row_number() OVER (ORDER BY completions / attempts DESC, nfl_id) AS rank
FROM (
    SELECT nfl_id, count(*) AS attempts, count(*) FILTER (pass_result = 'C') AS completions
    FROM player_plays WHERE position = 'QB' AND down = 1 AND pass_result IN ('C', 'I', 'IN')
    GROUP BY nfl_id
) LEFT JOIN roster_names USING (nfl_id)
