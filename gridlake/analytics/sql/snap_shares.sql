WITH snaps AS (
    SELECT *, if(team = possession_team, 'offense', 'defense') AS unit
    FROM player_plays WHERE possession_team IS NOT NULL
),
units AS (SELECT game_id, team, unit, count(DISTINCT play_id) AS unit_snaps FROM snaps GROUP BY ALL)
SELECT game_id, team, unit, nfl_id, count(*) AS snaps, unit_snaps,
    count(*) / unit_snaps AS snap_share
FROM snaps JOIN units USING (game_id, team, unit) GROUP BY game_id, team, unit, nfl_id, unit_snaps
