SELECT * EXCLUDE (height_lost, birth_date_lost) FROM roster
