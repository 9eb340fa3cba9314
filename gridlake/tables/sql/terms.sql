-- The terms that the statements of all packages may use.
WITH
frames AS (SELECT DISTINCT * FROM tracking),

first_frames AS (
    SELECT * RENAME (team AS side) FROM tracking
    WHERE nfl_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, play_id, nfl_id ORDER BY frame_id) = 1
),

scheduled_frames AS (
    SELECT tracking.* RENAME (team AS side), week, game_date,
        if(tracking.team = 'home', home_team_abbr, visitor_team_abbr) AS team
    FROM tracking JOIN games USING (game_id)
),

participation AS (
    SELECT first_frames.*, week, game_date,
        if(side = 'home', home_team_abbr, visitor_team_abbr) AS team
    FROM first_frames JOIN games USING (game_id)
),

player_plays AS (SELECT * FROM participation JOIN plays USING (game_id, play_id)),

position_tables (position, table_name, is_defense) AS (
    VALUES
        ('OLB', 'lb_stats', true), ('ILB', 'lb_stats', true),
        ('MLB', 'lb_stats', true), ('LB', 'lb_stats', true),
        ('SS', 'safeties_stats', true), ('FS', 'safeties_stats', true),
        ('CB', 'cb_stats', true),
        ('QB', 'qb_stats', false), ('TE', 'te_stats', false), ('WR', 'wr_stats', false)
),

defender_positions AS (SELECT position FROM position_tables WHERE is_defense),

defender_plays AS (SELECT * FROM player_plays JOIN defender_positions USING (position)),

position_rows AS (
    SELECT * RENAME (yards_to_go AS yds_to_go)
    FROM player_plays JOIN position_tables USING (position)
    WHERE CASE
        WHEN is_defense THEN pass_result IN ('I', 'S', 'IN')
        WHEN position = 'QB' THEN true
        ELSE play_type = 'play_type_pass' AND pass_result = 'C'
    END
),

bio_keys AS (
    SELECT *, string_split(player_id, '/')[1] AS slug, string_split(player_id, '/')[2] AS id_text
    FROM bios
),

roster_keys AS (
    SELECT season_roster.*, team_name, lower(replace(full_player_name, ' ', '')) AS name_key
    FROM season_roster LEFT JOIN teams ON team = team_abbr
),

cleaned_players AS (
    SELECT nfl_id, weight, college_name,
        round_even(if(number < 10, number, number / 12), 1) AS height,
        CASE
            WHEN regexp_full_match(text, '\d+') THEN try_cast(text AS INT)
            WHEN regexp_full_match(text, '\d+-\d+')
                THEN split_part(text, '-', 1)::INT * 12 + split_part(text, '-', 2)::INT
        END AS height_inches,
        CASE
            WHEN regexp_full_match(born, '\d\d/\d\d/\d{4}') THEN try_strptime(born, '%m/%d/%Y')
            WHEN regexp_full_match(born, '\d{4}-\d\d-\d\d') THEN try_strptime(born, '%Y-%m-%d')
        END::DATE AS birth_date,
        text IS NOT NULL AND height IS NULL AS height_lost,
        born IS NOT NULL AND birth_date IS NULL AS birth_date_lost
    FROM (
        SELECT nfl_id, weight, college_name, birth_date AS born, trim(height, ' ') AS text,
            CASE WHEN regexp_full_match(text, '\d+([.-]\d+)?')
                THEN replace(text, '-', '.')::DOUBLE END AS number
        FROM players
    )
),

roster_base AS (
    SELECT nfl_id, display_name, position, team, jersey_number, game_id FROM scheduled_frames
    WHERE nfl_id IS NOT NULL AND side = 'home'
    QUALIFY row_number() OVER (PARTITION BY nfl_id ORDER BY game_id, play_id, frame_id) = 1
),

roster AS (
    SELECT nfl_id, display_name, roster_base.position, team, jersey_number, high_school,
        high_school_location, birth_place, height, weight, birth_date, college_name,
        height_inches, height_lost, birth_date_lost
    FROM roster_base JOIN cleaned_players USING (nfl_id) JOIN bio_keys ON id_text = nfl_id::VARCHAR
),

roster_names AS (SELECT DISTINCT nfl_id, display_name FROM roster),

lake_table_names AS (SELECT table_name FROM position_tables UNION SELECT 'roster'),

lake_rows AS (
    SELECT table_name, nfl_id, team, game_id, play_id FROM position_rows
    UNION ALL SELECT 'roster', nfl_id, team, NULL, NULL FROM roster
),

short_names AS (
    SELECT game_id, play_id, nfl_id,
        display_name[1] || '.' || display_name[instr(display_name, ' ') + 1:] AS short_name
    FROM first_frames WHERE contains(display_name, ' ')
),

play_events AS (
    SELECT game_id, play_id,
        min(frame_id) FILTER (event = 'ball_snap') AS snap_frame,
        min(frame_id) FILTER (event = 'pass_forward') AS throw_frame,
        min(frame_id) FILTER (event = 'pass_arrived') AS arrival_frame
    FROM tracking GROUP BY ALL
),

located_frames AS (
    SELECT * FROM frames JOIN play_events USING (game_id, play_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
),

csv_files AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
        [
            [
                if(f[1] = '"', regexp_extract(f, '"((""|[^"])*)', 1).replace('""', '"'), f)
                FOR f IN regexp_extract_all(',' || line, ',(("[^"]*"?)*[^,]*)', 1)
            ]
            FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''
        ] AS lines
    FROM landing_files WHERE file_name LIKE '%.csv'
),

csv_records AS (
    SELECT file_path, file_name,
        map(header, [nullif(nullif(fields[i + 1], ''), 'NA') FOR i IN range(len(header))]) AS record
    FROM (
        SELECT file_path, file_name, lines[1] AS header, unnest(lines[2:]) AS fields FROM csv_files
    )
)
