SELECT table_name, game_id, play_id, nfl_id, team, position, pass_result FROM position_rows
