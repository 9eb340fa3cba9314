SELECT table_name, team, game_id, count(*) AS row_count, count(DISTINCT nfl_id) AS players,
    game_id IN (
        SELECT game_id FROM tracking
        WHERE delivered_at > (SELECT max(delivered_at) - INTERVAL 720 HOUR FROM tracking)
    ) AS refreshed
FROM position_rows GROUP BY table_name, team, game_id
