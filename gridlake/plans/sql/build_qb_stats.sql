SELECT nfl_id, team, position, route, play_id, game_id, play_description, down, yds_to_go,
    play_type, offense_formation, personnel_o, defenders_in_the_box, number_of_pass_rushers,
    personnel_d, type_dropback, pass_result, offense_play_result
FROM position_rows WHERE table_name = 'qb_stats'
