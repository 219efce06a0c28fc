SELECT * EXCLUDE (pulled_at, is_history, team_name), pulled_at
FROM all_tables
WHERE NOT is_history AND round < 100
QUALIFY row_number() OVER (
    PARTITION BY league_id, season, standings_type_id, round, team_id ORDER BY pulled_at) = 1
