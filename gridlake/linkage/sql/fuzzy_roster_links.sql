-- DuckDB measures edit distance in bytes, so each pair is first respelled in one-byte letters.
WITH entries AS (
    SELECT DISTINCT gsis_id, team, full_player_name, team_name, name_key FROM roster_keys
    WHERE team IS NOT NULL AND full_player_name IS NOT NULL
),
pairs AS (
    SELECT DISTINCT team_name, name_key, player_id, slug, name_key || slug AS alphabet
    FROM entries JOIN bio_keys ON team_name = current_team WHERE player_id IS NOT NULL
),
respelled AS (
    SELECT *,
        [chr(instr(alphabet, letter)::INT) FOR letter IN regexp_extract_all(name_key, '.')] AS a,
        [chr(instr(alphabet, letter)::INT) FOR letter IN regexp_extract_all(slug, '.')] AS b
    FROM pairs
),
candidates AS (
    SELECT team_name, name_key, player_id, levenshtein(
        coalesce(array_to_string(a, ''), ''), coalesce(array_to_string(b, ''), '')
    )::INT AS distance
    FROM respelled
),
closest AS (
    SELECT *, count(*) OVER (PARTITION BY team_name, name_key, distance) AS tied
    FROM candidates WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY team_name, name_key ORDER BY distance, player_id) = 1
)
SELECT gsis_id, team, full_player_name, player_id, distance, coalesce(tied, 0) AS tied
FROM entries LEFT JOIN closest USING (team_name, name_key)
