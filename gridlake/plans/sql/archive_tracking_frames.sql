SELECT game_id, team, week, count(*) AS frame_rows, count(*) - count(nfl_id) AS ball_rows,
    count(DISTINCT play_id) AS plays, min(frame_time) AS first_time, max(frame_time) AS last_time
FROM (SELECT DISTINCT * FROM scheduled_frames) GROUP BY ALL
