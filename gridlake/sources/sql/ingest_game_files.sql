SELECT file_path,
    try_cast(regexp_extract(record['gameId'], '^-?\d+$') AS BIGINT) AS game_id,
    try_cast(record['gameDate'] AS DATE) AS game_date,
    record['homeTeamAbbr'] AS home_team_abbr,
    record['visitorTeamAbbr'] AS visitor_team_abbr,
    try_cast(regexp_extract(record['week'], '^-?\d+$') AS INT) AS week
FROM csv_records WHERE file_name GLOB 'games.csv'
