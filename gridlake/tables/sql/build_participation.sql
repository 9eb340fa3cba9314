SELECT game_id, play_id, nfl_id, week, side, team, display_name, jersey_number, position,
    play_direction, route
FROM participation
