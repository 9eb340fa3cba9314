SELECT kind, key_id, count(*) AS estimated_rows, (SELECT count(*) FROM tracking) AS total_rows
FROM (
    SELECT 'game' AS kind, game_id AS key_id FROM tracking
    UNION ALL SELECT 'player', nfl_id FROM tracking WHERE nfl_id IS NOT NULL
) GROUP BY kind, key_id
HAVING count(*) * 500 >= (SELECT count(*) FROM tracking)
