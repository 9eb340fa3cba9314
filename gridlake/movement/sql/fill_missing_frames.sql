WITH gaps AS (
    SELECT game_id, play_id, nfl_id, frame_id AS start_frame, x AS start_x, y AS start_y,
        lead(frame_id) OVER track AS end_frame, lead(x) OVER track AS end_x,
        lead(y) OVER track AS end_y
    FROM located_frames WHERE nfl_id IS NOT NULL
    WINDOW track AS (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id)
    QUALIFY end_frame - start_frame BETWEEN 2 AND 5
),
missing AS (SELECT *, unnest(range(start_frame + 1, end_frame))::INT AS frame_id FROM gaps)
SELECT game_id, play_id, nfl_id, frame_id,
    start_x + (end_x - start_x) * (frame_id - start_frame) / (end_frame - start_frame) AS x,
    start_y + (end_y - start_y) * (frame_id - start_frame) / (end_frame - start_frame) AS y,
    frame_time IS NULL AS was_absent
FROM missing LEFT JOIN frames USING (game_id, play_id, nfl_id, frame_id)
