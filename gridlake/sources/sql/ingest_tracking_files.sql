SELECT file_path,
    try_cast(regexp_extract(record['gameId'], '^-?\d+$') AS BIGINT) AS game_id,
    try_cast(regexp_extract(record['playId'], '^-?\d+$') AS BIGINT) AS play_id,
    try_cast(regexp_extract(record['nflId'], '^-?\d+$') AS BIGINT) AS nfl_id,
    try_cast(regexp_extract(record['frameId'], '^-?\d+$') AS INT) AS frame_id,
    try_cast(record['frameTime'] AS TIMESTAMPTZ) AS frame_time,
    record['displayName'] AS display_name,
    try_cast(regexp_extract(record['jerseyNumber'], '^-?\d+$') AS INT) AS jersey_number,
    record['position'] AS position,
    record['team'] AS team,
    record['playDirection'] AS play_direction,
    record['route'] AS route,
    nullif(try_cast(record['x'] AS DOUBLE), 'NaN') AS x,
    nullif(try_cast(record['y'] AS DOUBLE), 'NaN') AS y,
    nullif(try_cast(record['speed'] AS DOUBLE), 'NaN') AS speed,
    record['event'] AS event
FROM csv_records WHERE file_name GLOB 'week*.csv'
