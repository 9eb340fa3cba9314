SELECT * EXCLUDE (weight, college_name) FROM cleaned_players
