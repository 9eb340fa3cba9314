SELECT nfl_id, route, count(*) AS runs,
    count(*) / sum(count(*)) OVER (PARTITION BY nfl_id) AS route_share,
    count(*) FILTER (pass_result = 'C') AS completed_plays,
    (row_number() OVER (PARTITION BY nfl_id ORDER BY count(*) DESC, route))::INT AS route_rank
FROM player_plays WHERE position IN ('WR', 'TE') AND route IS NOT NULL GROUP BY nfl_id, route
