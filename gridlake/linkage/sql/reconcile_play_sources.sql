SELECT k.game_id, k.play_id, max(offense_play_result) AS plays_yards,
    count(other.play_id) AS other_rows,
    CASE WHEN count(DISTINCT yards_gained) = 1 THEN max(yards_gained) END AS other_yards,
    CASE
        WHEN count(plays.play_id) = 0 THEN 'only_play_by_play'
        WHEN other_rows = 0 THEN 'only_plays'
        WHEN count(DISTINCT yards_gained) > 1 THEN 'conflicting'
        WHEN plays_yards IS NULL OR other_yards IS NULL THEN 'yards_unknown'
        WHEN plays_yards <> other_yards THEN 'yards_differ'
        ELSE 'match'
    END AS status
FROM (
    SELECT game_id, play_id FROM plays
    UNION SELECT game_id, play_id FROM play_by_play WHERE play_type = 'pass'
) k
LEFT JOIN plays USING (game_id, play_id) LEFT JOIN play_by_play other USING (game_id, play_id)
GROUP BY k.game_id, k.play_id
