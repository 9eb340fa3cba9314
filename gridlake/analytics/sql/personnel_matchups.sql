WITH listed AS (SELECT * FROM plays WHERE personnel_o IS NOT NULL AND personnel_d IS NOT NULL),
entries AS (
    SELECT game_id, play_id, unit, unnest(string_split(personnel, ',')) AS entry,
        generate_subscripts(string_split(personnel, ','), 1) AS place
    FROM listed UNPIVOT (personnel FOR unit IN (personnel_o, personnel_d))
),
counts AS (
    SELECT game_id, play_id,
        unit || ' ' || trim(regexp_replace(entry, '^ *\d\d?', ''), ' ') AS code,
        arg_min(regexp_extract(entry, '\d\d?')::INT, place) AS number
    FROM entries WHERE regexp_matches(entry, '^ *\d') GROUP BY ALL
),
groupings AS (
    SELECT game_id, play_id, pass_result, offense_play_result,
        max(if(code = 'personnel_o RB', number, 0)) AS backs,
        max(if(code = 'personnel_o TE', number, 0)) AS tight_ends,
        max(if(code = 'personnel_o WR', number, 0)) AS wide_receivers,
        max(if(code = 'personnel_d DB', number, 0)) AS defensive_backs
    FROM listed LEFT JOIN counts USING (game_id, play_id) GROUP BY ALL
)
SELECT backs, tight_ends, wide_receivers, defensive_backs, count(*) AS plays,
    count(*) FILTER (pass_result = 'C') AS completions,
    count(*) FILTER (pass_result = 'S') AS sacks, avg(offense_play_result) AS mean_yards
FROM groupings GROUP BY ALL
