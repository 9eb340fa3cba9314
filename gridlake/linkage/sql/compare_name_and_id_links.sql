SELECT nfl_id, name_key,
    count(DISTINCT player_id) FILTER (slug = name_key) AS name_matches,
    count(DISTINCT player_id) FILTER (id_text = nfl_id::VARCHAR) AS id_matches,
    count(DISTINCT player_id) FILTER (slug = name_key AND id_text = nfl_id::VARCHAR) AS both_matches
FROM (SELECT nfl_id, lower(replace(display_name, ' ', '')) AS name_key FROM players)
LEFT JOIN bio_keys ON slug = name_key OR id_text = nfl_id::VARCHAR
GROUP BY nfl_id, name_key
