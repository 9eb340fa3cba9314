SELECT team, game_id, count(*) AS row_count, (count(*) + 10) // 11 AS file_count,
    least(count(*), 11) AS largest_file_rows
FROM position_rows WHERE table_name = 'qb_stats' GROUP BY ALL
