SELECT nfl_id, count(*) AS receptions, sum(offense_play_result)::BIGINT AS yards,
    max(offense_play_result) AS longest
FROM (
    SELECT * FROM short_names JOIN plays USING (game_id, play_id)
    WHERE pass_result = 'C' AND contains(play_description, ' to ' || short_name || ' for ')
    QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
) GROUP BY nfl_id
