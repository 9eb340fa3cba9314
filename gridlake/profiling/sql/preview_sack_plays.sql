SELECT game_id, play_id, play_description, play_type, pass_result, offense_play_result
FROM plays WHERE pass_result = 'S' ORDER BY game_id, play_id LIMIT 5
