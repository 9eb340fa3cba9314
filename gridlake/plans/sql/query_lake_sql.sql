SELECT table_name, team, count(*) AS player_plays, count(DISTINCT game_id) AS games,
    count(DISTINCT p.nfl_id) AS players, count(DISTINCT r.nfl_id) AS rostered_players,
    avg(weight) AS mean_weight
FROM position_rows p LEFT JOIN (SELECT DISTINCT nfl_id, weight FROM roster) r ON p.nfl_id = r.nfl_id
GROUP BY ALL
