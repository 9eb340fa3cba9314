SELECT coalesce(position, 'unknown') AS position, count(*) AS players,
    median(height_inches) AS median_height_inches, avg(weight) AS mean_weight,
    median((SELECT min(game_date) FROM games) - birth_date) AS median_age_days
FROM (SELECT DISTINCT nfl_id, position, height_inches, weight, birth_date FROM roster)
GROUP BY 1
