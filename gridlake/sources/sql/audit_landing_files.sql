WITH expected (pattern, names) AS (
    VALUES
        ('week*.csv', [
            'gameId', 'playId', 'nflId', 'frameId', 'frameTime', 'displayName', 'jerseyNumber',
            'position', 'team', 'playDirection', 'route', 'x', 'y', 'speed', 'event'
        ]),
        ('games.csv', ['gameId', 'gameDate', 'homeTeamAbbr', 'visitorTeamAbbr', 'week']),
        ('plays.csv', [
            'gameId', 'playId', 'playDescription', 'quarter', 'down', 'yardsToGo', 'possessionTeam',
            'playType', 'absoluteYardline', 'offenseFormation', 'personnelO', 'defendersInTheBox',
            'numberOfPassRushers', 'personnelD', 'typeDropback', 'passResult', 'offensePlayResult'
        ]),
        ('players.csv', [
            'nflId', 'displayName', 'position', 'height', 'weight', 'birthDate', 'collegeName'
        ])
)
SELECT file_path, len(lines[2:]) AS data_lines,
    len([1 FOR fields IN lines IF len(fields) < len(header)]) AS short_lines,
    len([1 FOR fields IN lines IF len(fields) > len(header)]) AS long_lines,
    len([1 FOR name IN names IF NOT list_contains(header, name)])::INT AS missing_columns,
    len([1 FOR name IN header IF NOT list_contains(names, name)])::INT AS extra_columns,
    data_lines > 0 AND short_lines + long_lines + missing_columns = 0 AS passed
FROM (SELECT *, coalesce(lines[1], []) AS header FROM csv_files)
JOIN expected ON file_name GLOB pattern
