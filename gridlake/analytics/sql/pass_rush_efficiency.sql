SELECT team, count(*) AS plays_defended, count(*) FILTER (pass_result = 'S') AS sacks,
    sacks / plays_defended AS sack_rate, row_number() OVER (ORDER BY sack_rate DESC, team) AS rank
FROM (SELECT DISTINCT team, game_id, play_id, pass_result FROM defender_plays)
GROUP BY team
