SELECT make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, count(*) AS row_count,
    count(*) FILTER (delivered_at > frame_time + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (x IS NULL OR y IS NULL) AS unlocated_rows,
    count(*) FILTER (week IS NULL) AS unknown_game_rows, min(frame_time) AS oldest_frame_time
FROM tracking LEFT JOIN games USING (game_id) GROUP BY ALL
