SELECT nfl_id, display_name, sack_plays,
    row_number() OVER (ORDER BY sack_plays DESC, nfl_id) AS rank
FROM (
    SELECT nfl_id, count(*) AS sack_plays
    FROM defender_plays WHERE pass_result = 'S' GROUP BY nfl_id
) LEFT JOIN roster_names USING (nfl_id)
