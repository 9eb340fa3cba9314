WITH weeks AS (
    SELECT nfl_id, week, team, game_id, display_name, position FROM scheduled_frames
    WHERE side = 'home'
    QUALIFY row_number() OVER (
        PARTITION BY nfl_id, week, team ORDER BY game_id, play_id, frame_id
    ) = 1
)
SELECT a.*, b.week AS week_2, b.team AS team_2, b.game_id AS game_id_2, b.position AS position_2
FROM weeks a JOIN weeks b ON a.nfl_id = b.nfl_id AND b.week = a.week + 1
