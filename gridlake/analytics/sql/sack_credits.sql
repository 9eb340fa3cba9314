WITH after_sack AS (
    SELECT game_id, play_id, play_description[instr(play_description, ' sacked '):] AS text
    FROM plays WHERE pass_result = 'S' AND contains(play_description, ' sacked ')
),
after_bracket AS (
    SELECT game_id, play_id, text[instr(text, '(') + 1:] AS text
    FROM after_sack WHERE contains(text, '(')
),
named AS (
    SELECT game_id, play_id, string_split(text[:instr(text, ')') - 1], '; ') AS names,
        unnest(names) AS short_name
    FROM after_bracket WHERE contains(text, ')')
),
unambiguous AS (
    SELECT * FROM short_names QUALIFY count(*) OVER (PARTITION BY game_id, play_id, short_name) = 1
)
SELECT nfl_id, count(DISTINCT (game_id, play_id)) AS sack_plays,
    count(*) FILTER (len(names) = 1) AS solo_sacks, sum(1 / len(names)) AS sacks
FROM named JOIN unambiguous USING (game_id, play_id, short_name) GROUP BY nfl_id
