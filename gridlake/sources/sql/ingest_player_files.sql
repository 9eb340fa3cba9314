SELECT file_path,
    try_cast(regexp_extract(record['nflId'], '^-?\d+$') AS BIGINT) AS nfl_id,
    record['displayName'] AS display_name,
    record['position'] AS position,
    record['height'] AS height,
    try_cast(regexp_extract(record['weight'], '^-?\d+$') AS INT) AS weight,
    record['birthDate'] AS birth_date,
    record['collegeName'] AS college_name
FROM csv_records WHERE file_name GLOB 'players.csv'
