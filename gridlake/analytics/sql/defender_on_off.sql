WITH lineups AS (
    SELECT team, game_id, play_id, offense_play_result AS yards, list(nfl_id) AS lineup
    FROM defender_plays WHERE offense_play_result IS NOT NULL GROUP BY ALL
)
SELECT nfl_id, team,
    count(*) FILTER (list_contains(lineup, nfl_id)) AS plays_on,
    count(*) FILTER (NOT list_contains(lineup, nfl_id)) AS plays_off,
    avg(yards) FILTER (list_contains(lineup, nfl_id)) AS yards_on,
    avg(yards) FILTER (NOT list_contains(lineup, nfl_id)) AS yards_off
FROM (SELECT DISTINCT team, unnest(lineup) AS nfl_id FROM lineups) JOIN lineups USING (team)
GROUP BY nfl_id, team
