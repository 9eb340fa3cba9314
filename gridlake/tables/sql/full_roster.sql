WITH seen AS (
    SELECT nfl_id, display_name, position, team, jersey_number,
        bool_or(side IS NOT DISTINCT FROM 'home') OVER (PARTITION BY nfl_id) AS seen_at_home
    FROM scheduled_frames WHERE nfl_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nfl_id ORDER BY game_id, play_id, frame_id) = 1
)
SELECT seen.* EXCLUDE (seen_at_home), college_name, seen_at_home,
    players.nfl_id IS NOT NULL AS in_players,
    (SELECT count(*) FROM bio_keys WHERE id_text = seen.nfl_id::VARCHAR) AS bio_rows,
    seen.nfl_id IN (SELECT nfl_id FROM roster) AS on_roster
FROM seen LEFT JOIN players ON seen.nfl_id = players.nfl_id
