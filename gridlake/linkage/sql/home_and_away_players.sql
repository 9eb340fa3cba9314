WITH spells AS (
    SELECT nfl_id, side, team, count(DISTINCT game_id) AS games FROM scheduled_frames GROUP BY ALL
)
SELECT nfl_id, h.team AS home_team, a.team AS away_team, h.games AS home_games,
    a.games AS away_games
FROM spells h JOIN spells a USING (nfl_id) WHERE h.side = 'home' AND a.side = 'away'
