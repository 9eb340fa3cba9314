SELECT file_path,
    try_cast(regexp_extract(record['gameId'], '^-?\d+$') AS BIGINT) AS game_id,
    try_cast(regexp_extract(record['playId'], '^-?\d+$') AS BIGINT) AS play_id,
    record['playDescription'] AS play_description,
    try_cast(regexp_extract(record['down'], '^-?\d+$') AS INT) AS down,
    try_cast(regexp_extract(record['yardsToGo'], '^-?\d+$') AS INT) AS yards_to_go,
    record['playType'] AS play_type,
    record['offenseFormation'] AS offense_formation,
    record['personnelO'] AS personnel_o,
    try_cast(regexp_extract(record['defendersInTheBox'], '^-?\d+$') AS INT)
        AS defenders_in_the_box,
    try_cast(regexp_extract(record['numberOfPassRushers'], '^-?\d+$') AS INT)
        AS number_of_pass_rushers,
    record['personnelD'] AS personnel_d,
    record['typeDropback'] AS type_dropback,
    record['passResult'] AS pass_result,
    try_cast(regexp_extract(record['offensePlayResult'], '^-?\d+$') AS INT) AS offense_play_result
FROM csv_records WHERE file_name GLOB 'plays.csv'
