WITH cells AS (
    SELECT 'tracking' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM tracking)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'games', * FROM (SELECT COLUMNS(*)::VARCHAR FROM games)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'plays', * FROM (SELECT COLUMNS(*)::VARCHAR FROM plays)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'players', * FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bios', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bios)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'season_roster', * FROM (SELECT COLUMNS(*)::VARCHAR FROM season_roster)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'play_by_play', * FROM (SELECT COLUMNS(*)::VARCHAR FROM play_by_play)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT table_name, column_name,
        replace(lower(split_part(data_type, ' ', 1)), 'integer', 'int').replace('varchar', 'string')
            AS data_type
    FROM information_schema.columns
    WHERE table_name IN (
        'tracking', 'games', 'plays', 'players', 'bios', 'season_roster', 'play_by_play'
    )
)
SELECT declared.*, count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
    count(DISTINCT if(data_type = 'double' AND value = '-0.0', '0.0', value)) + least(null_count, 1)
        AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY declared.table_name, declared.column_name, data_type
