SELECT nfl_id, display_name, route_plays, distinct_routes,
    row_number() OVER (ORDER BY route_plays DESC, nfl_id) AS rank
FROM (
    SELECT nfl_id, count(route) AS route_plays, count(DISTINCT route) AS distinct_routes
    FROM position_rows WHERE table_name = 'te_stats' GROUP BY nfl_id
) LEFT JOIN roster_names USING (nfl_id)
WHERE route_plays > 0
