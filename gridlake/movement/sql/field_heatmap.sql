SELECT position, floor(round(depth, 2) / 5)::BIGINT AS depth_cell,
    floor(round(width, 2) / 5)::BIGINT AS width_cell, count(*) AS frames, avg(speed) AS mean_speed
FROM (
    SELECT position, speed,
        if(play_direction = 'right', x - absolute_yardline, absolute_yardline - x) AS depth,
        if(play_direction = 'right', y, 53.3 - y) AS width
    FROM located_frames JOIN plays USING (game_id, play_id)
    WHERE nfl_id IS NOT NULL AND position IS NOT NULL AND absolute_yardline IS NOT NULL
        AND play_direction IN ('left', 'right')
) GROUP BY ALL
