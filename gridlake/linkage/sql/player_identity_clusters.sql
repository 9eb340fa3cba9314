WITH RECURSIVE records (record_id) AS (
    SELECT 'players:' || nfl_id FROM players
    UNION SELECT 'bios:' || player_id FROM bios WHERE player_id IS NOT NULL
    UNION SELECT 'roster:' || gsis_id FROM season_roster
),
links (a, b) AS (
    SELECT 'bios:' || player_id, 'players:' || nfl_id
    FROM bio_keys JOIN players ON id_text = nfl_id::VARCHAR
    UNION SELECT 'bios:' || player_id, 'roster:' || gsis_id
    FROM bio_keys JOIN roster_keys ON slug = name_key AND current_team = team_name
),
reached (record_id, other) AS (
    SELECT record_id, record_id FROM records
    UNION SELECT record_id, b
    FROM reached JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON other = a
)
SELECT record_id, min(other) AS cluster_id, count(*) AS cluster_size,
    count(*) FILTER (starts_with(other, 'players:')) AS player_records
FROM reached GROUP BY record_id
