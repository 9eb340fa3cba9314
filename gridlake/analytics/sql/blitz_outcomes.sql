SELECT team, rush, count(*) AS plays,
    count(*) / sum(count(*)) OVER (PARTITION BY team) AS play_share,
    count(*) FILTER (pass_result = 'S') AS sacks,
    count(*) FILTER (pass_result = 'C') AS completions,
    count(*) FILTER (pass_result = 'IN') AS interceptions, avg(offense_play_result) AS mean_yards
FROM (
    SELECT *, if(possession_team = home_team_abbr, visitor_team_abbr, home_team_abbr) AS team,
        CASE WHEN number_of_pass_rushers >= 5 THEN 'blitz'
            WHEN number_of_pass_rushers < 5 THEN 'standard' ELSE 'unknown' END AS rush
    FROM plays JOIN games USING (game_id)
    WHERE pass_result IN ('C', 'I', 'IN', 'S')
        AND possession_team IN (home_team_abbr, visitor_team_abbr)
) GROUP BY team, rush
