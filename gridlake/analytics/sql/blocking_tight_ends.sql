SELECT nfl_id, display_name, blocking_plays, blocking_plays / plays AS blocking_share,
    row_number() OVER (ORDER BY blocking_plays DESC, nfl_id) AS rank
FROM (
    SELECT nfl_id, count(*) AS plays, count(*) - count(route) AS blocking_plays
    FROM position_rows WHERE table_name = 'te_stats' GROUP BY nfl_id
) LEFT JOIN roster_names USING (nfl_id)
WHERE blocking_plays > 0
