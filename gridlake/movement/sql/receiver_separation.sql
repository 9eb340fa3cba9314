WITH at_throw AS (
    SELECT * FROM located_frames
    WHERE frame_id = throw_frame AND nfl_id IS NOT NULL AND team IN ('home', 'away')
)
SELECT game_id, play_id, r.nfl_id, r.route, d.nfl_id AS defender_id,
    d.position AS defender_position, sqrt((r.x - d.x) ^ 2 + (r.y - d.y) ^ 2) AS separation
FROM at_throw r JOIN at_throw d USING (game_id, play_id)
WHERE r.route IS NOT NULL AND r.team <> d.team
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, r.nfl_id ORDER BY round(separation, 6), d.nfl_id
) = 1
