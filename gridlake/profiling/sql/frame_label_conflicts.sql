WITH labels AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY game_id, play_id, nfl_id, label ORDER BY frame_id
    ) AS kept_value
    FROM (
        SELECT game_id, play_id, nfl_id, frame_id, team, position, route, display_name,
            jersey_number::VARCHAR AS jersey_number
        FROM tracking WHERE nfl_id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (
        value FOR label IN (team, position, route, jersey_number, display_name)
    )
)
SELECT game_id, play_id, nfl_id, label, count(DISTINCT [value]) + 1 AS variants, kept_value,
    min(frame_id) AS change_frame_id, first(value ORDER BY frame_id) AS changed_value
FROM labels WHERE value IS DISTINCT FROM kept_value GROUP BY ALL
