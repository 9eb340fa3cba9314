SELECT game_id, play_id, count(*) AS frame_rows, count(DISTINCT nfl_id) AS players,
    max(frame_id) AS last_frame_id
FROM (
    SELECT DISTINCT
        try_cast(record['gameId'] AS BIGINT) AS game_id,
        try_cast(record['playId'] AS BIGINT) AS play_id,
        try_cast(record['nflId'] AS BIGINT) AS nfl_id,
        try_cast(record['frameId'] AS INT) AS frame_id
    FROM csv_records WHERE file_name GLOB 'week*.csv'
)
WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND frame_id IS NOT NULL GROUP BY ALL
