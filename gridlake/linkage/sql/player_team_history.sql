SELECT nfl_id, team, first(position ORDER BY game_id, play_id, frame_id) AS position,
    first(jersey_number ORDER BY game_id, play_id, frame_id) AS jersey_number,
    min(game_date) AS first_date, max(game_date) AS last_date, count(DISTINCT game_id) AS games,
    (row_number() OVER (PARTITION BY nfl_id ORDER BY first_date, team))::INT AS team_number
FROM scheduled_frames WHERE nfl_id IS NOT NULL AND side IN ('home', 'away') GROUP BY nfl_id, team
