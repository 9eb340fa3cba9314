SELECT name_key, gsis_id, full_player_name, r.position, team, player_id,
    b.position AS bio_position, number AS jersey_text
FROM roster_keys r JOIN bio_keys b ON name_key = slug AND team_name = current_team
WHERE current_status = 'Active'
