SELECT nfl_id, game_id, play_id, display_name, jersey_number, t.position, player_id, birth_place,
    high_school, high_school_location
FROM (
    SELECT * FROM tracking
    QUALIFY row_number() OVER (PARTITION BY game_id, nfl_id ORDER BY play_id, frame_id) = 1
) t JOIN bio_keys ON id_text = nfl_id::VARCHAR
