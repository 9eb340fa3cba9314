SELECT passer_player_id, nfl_id, count(*) AS votes,
    (sum(count(*)) OVER (PARTITION BY passer_player_id))::BIGINT AS total_votes,
    count(*) OVER (PARTITION BY passer_player_id) AS candidates
FROM (SELECT DISTINCT game_id, play_id, passer_player_id FROM play_by_play)
JOIN first_frames USING (game_id, play_id)
WHERE position = 'QB' AND passer_player_id IS NOT NULL GROUP BY passer_player_id, nfl_id
QUALIFY row_number() OVER (PARTITION BY passer_player_id ORDER BY votes DESC, nfl_id) = 1
