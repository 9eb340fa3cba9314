SELECT game_id, play_id, nfl_id, team, position, route, frame_id AS first_frame_id, frames
FROM participation
JOIN (SELECT game_id, play_id, nfl_id, count(*) AS frames FROM frames GROUP BY ALL)
    USING (game_id, play_id, nfl_id)
