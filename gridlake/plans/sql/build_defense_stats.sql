SELECT table_name, nfl_id, team, position, play_id, game_id, play_description, offense_formation,
    personnel_o, defenders_in_the_box, number_of_pass_rushers, personnel_d, pass_result
FROM position_rows WHERE is_defense
