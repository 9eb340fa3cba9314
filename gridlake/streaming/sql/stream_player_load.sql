SELECT nfl_id, to_timestamp((floor(epoch(frame_time) / 300) - earlier) * 300) AS period_start,
    count(*) AS frames, avg(speed) AS mean_speed, max(speed) AS top_speed
FROM (SELECT *, unnest([0, 1]) AS earlier FROM frames)
WHERE nfl_id IS NOT NULL AND speed IS NOT NULL GROUP BY ALL
