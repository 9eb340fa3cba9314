WITH documents AS (
    SELECT file_path, try_cast(content AS JSON) AS document,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        END AS objects
    FROM landing_files WHERE string_split(file_path, '/')[-1] = 'Basic_Stats.json'
)
SELECT file_path, bio ->> 'Player_Id' AS player_id,
    string_split(player_id, '/')[1] AS name_slug, string_split(player_id, '/')[2] AS id_text,
    bio ->> 'Position' AS position, bio ->> 'High_School' AS high_school,
    bio ->> 'High_School_Location' AS high_school_location, bio ->> 'Birth_Place' AS birth_place
FROM (
    SELECT file_path, unnest(objects) AS bio FROM documents
    WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN objects])
)
