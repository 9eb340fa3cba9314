WITH roster_checks AS (
    SELECT
        count(*) FILTER (contains(height::VARCHAR, '-')) AS height_format,
        count(*) FILTER (contains(birth_date::VARCHAR, '/')) AS birth_date_format,
        count(*) FILTER (height_lost) AS height_lost,
        count(*) FILTER (birth_date_lost) AS birth_date_lost,
        count(*) - count(DISTINCT nfl_id) AS unique_key
    FROM roster
),
position_checks AS (
    SELECT table_name, (count(nfl_id) = 0)::BIGINT AS non_empty,
        count(nfl_id) - count(DISTINCT (game_id, play_id, nfl_id)) FILTER (nfl_id IS NOT NULL)
            AS unique_key
    FROM lake_table_names LEFT JOIN position_rows USING (table_name)
    WHERE table_name <> 'roster' GROUP BY table_name
)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'roster' AS table_name, *
    FROM roster_checks UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT * FROM position_checks UNPIVOT (violations FOR check_name IN (non_empty, unique_key))
)
