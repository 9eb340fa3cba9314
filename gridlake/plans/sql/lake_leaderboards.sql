WITH player_measures AS (
    SELECT 'best_first_down_qbs' AS question, nfl_id, sum(offense_play_result)::DOUBLE AS measure
    FROM position_rows WHERE table_name = 'qb_stats' AND down = 1 AND pass_result = 'C' GROUP BY ALL
    UNION ALL
    SELECT 'first_down_qb_accuracy', nfl_id, count(*) FILTER (pass_result = 'C') / count(*)
    FROM position_rows
    WHERE table_name = 'qb_stats' AND down = 1 AND pass_result IN ('C', 'I', 'IN') GROUP BY ALL
    UNION ALL
    SELECT if(route IS NULL, 'blocking_tight_ends', 'route_running_tight_ends'), nfl_id, count(*)
    FROM position_rows WHERE table_name = 'te_stats' GROUP BY ALL
    UNION ALL
    SELECT 'sack_leaders', nfl_id, count(*) FROM defender_plays WHERE pass_result = 'S' GROUP BY ALL
),
measures AS (
    SELECT question, nfl_id, display_name AS name, measure
    FROM player_measures LEFT JOIN roster_names USING (nfl_id)
    UNION ALL
    SELECT 'best_receiver_colleges', NULL, college_name, sum(offense_play_result)::DOUBLE
    FROM position_rows JOIN (SELECT DISTINCT nfl_id, college_name FROM roster) USING (nfl_id)
    WHERE table_name = 'wr_stats' AND college_name IS NOT NULL GROUP BY college_name
)
SELECT question,
    row_number() OVER (PARTITION BY question ORDER BY measure DESC NULLS LAST, nfl_id, name) AS rank,
    nfl_id, name, measure
FROM measures
