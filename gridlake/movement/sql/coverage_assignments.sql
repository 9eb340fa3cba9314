WITH in_play AS (
    SELECT * FROM located_frames
    WHERE frame_id BETWEEN snap_frame AND throw_frame
        AND nfl_id IS NOT NULL AND team IN ('home', 'away')
),
marks AS (
    SELECT game_id, play_id, d.nfl_id, r.nfl_id AS receiver_id,
        sqrt((r.x - d.x) ^ 2 + (r.y - d.y) ^ 2) AS yards
    FROM in_play d JOIN in_play r USING (game_id, play_id, frame_id)
    WHERE d.position IN (FROM defender_positions) AND r.route IS NOT NULL AND r.team <> d.team
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id, frame_id, d.nfl_id ORDER BY round(yards, 6), r.nfl_id
    ) = 1
)
SELECT game_id, play_id, nfl_id,
    (sum(count(*)) OVER (PARTITION BY game_id, play_id, nfl_id))::BIGINT AS frames,
    receiver_id, count(*) AS frames_on_receiver, avg(yards) AS mean_distance
FROM marks GROUP BY game_id, play_id, nfl_id, receiver_id
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, nfl_id ORDER BY count(*) DESC, receiver_id
) = 1
