SELECT nfl_id,
    count(*) FILTER (table_name = 'roster') AS roster_rows,
    count(*) FILTER (table_name IN ('lb_stats', 'safeties_stats', 'cb_stats')) AS defense_rows,
    count(*) FILTER (table_name = 'qb_stats') AS qb_rows,
    count(*) FILTER (table_name IN ('te_stats', 'wr_stats')) AS receiver_rows
FROM lake_rows
WHERE nfl_id IN (SELECT nfl_id FROM roster_names ORDER BY sha256(nfl_id::VARCHAR) LIMIT 50)
GROUP BY nfl_id
