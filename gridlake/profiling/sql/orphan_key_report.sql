WITH links (link, source, target) AS (
    VALUES
        ('tracking_to_games', 'tracked game', 'listed game'),
        ('plays_to_games', 'played game', 'listed game'),
        ('games_to_tracking', 'listed game', 'tracked game'),
        ('tracking_to_plays', 'tracked play', 'listed play'),
        ('plays_to_tracking', 'listed play', 'tracked play'),
        ('tracking_to_players', 'tracked player', 'listed player'),
        ('players_to_bios', 'listed player', 'described player')
),
keys (kind, key) AS (
    SELECT 'tracked game', game_id::VARCHAR FROM tracking
    UNION ALL SELECT 'played game', game_id::VARCHAR FROM plays
    UNION ALL SELECT 'listed game', game_id::VARCHAR FROM games
    UNION ALL SELECT 'tracked play', game_id || ' ' || play_id FROM tracking
    UNION ALL SELECT 'listed play', game_id || ' ' || play_id FROM plays
    UNION ALL SELECT 'tracked player', nfl_id::VARCHAR FROM tracking
    UNION ALL SELECT 'listed player', nfl_id::VARCHAR FROM players
    UNION ALL SELECT 'described player', id_text FROM bio_keys
)
SELECT link, count(DISTINCT s.key) AS checked_keys,
    count(DISTINCT s.key) FILTER (t.key IS NULL) AS orphan_keys,
    count(s.key) FILTER (t.key IS NULL) AS orphan_rows
FROM links LEFT JOIN keys s ON s.kind = source
LEFT JOIN (SELECT DISTINCT * FROM keys) t ON t.kind = target AND t.key = s.key
GROUP BY link
