SELECT q.nfl_id AS qb_id, r.nfl_id AS receiver_id, count(*) AS plays,
    count(*) FILTER (q.pass_result = 'C') AS completions,
    coalesce(sum(q.offense_play_result), 0)::BIGINT AS yards,
    row_number() OVER (PARTITION BY qb_id ORDER BY yards DESC, receiver_id) AS partner_rank
FROM player_plays q JOIN player_plays r USING (game_id, play_id, team)
WHERE q.position = 'QB' AND r.position IN ('WR', 'TE') GROUP BY q.nfl_id, r.nfl_id
