SELECT position, table_name, count(*) AS player_plays, count(DISTINCT nfl_id) AS players
FROM first_frames LEFT JOIN position_tables USING (position) GROUP BY ALL
