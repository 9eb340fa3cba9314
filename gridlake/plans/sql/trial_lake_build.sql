SELECT table_name, game_id, play_id, nfl_id, team, position FROM position_rows
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY game_id, play_id, nfl_id) <= 100
