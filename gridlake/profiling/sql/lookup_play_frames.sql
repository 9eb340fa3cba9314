SELECT week, game_id, play_id, nfl_id, frame_id, display_name, position, team, x, y, event
FROM tracking JOIN (
    SELECT week, game_id, play_id FROM plays JOIN games USING (game_id)
    WHERE offense_play_result IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY week ORDER BY offense_play_result DESC, game_id, play_id
    ) = 1
) USING (game_id, play_id)
