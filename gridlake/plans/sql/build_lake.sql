SELECT table_name, count(nfl_id) AS row_count, count(DISTINCT nfl_id) AS players,
    count(DISTINCT team) AS teams,
    count(DISTINCT (team, game_id)) FILTER (team IS NOT NULL) AS partition_count,
    (SELECT count(DISTINCT table_name) = 6 FROM position_rows) AS published
FROM lake_table_names LEFT JOIN lake_rows USING (table_name)
GROUP BY table_name
