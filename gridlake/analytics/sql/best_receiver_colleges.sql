SELECT college_name, count(DISTINCT nfl_id) AS receivers, count(*) AS player_plays,
    sum(offense_play_result)::BIGINT AS total_yards,
    row_number() OVER (ORDER BY total_yards DESC NULLS LAST, college_name) AS rank
FROM position_rows JOIN (SELECT DISTINCT nfl_id, college_name FROM roster) USING (nfl_id)
WHERE table_name = 'wr_stats' AND college_name IS NOT NULL
GROUP BY college_name
