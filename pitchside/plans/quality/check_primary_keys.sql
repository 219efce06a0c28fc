WITH keyed (check_name, key) AS (
    SELECT 'raw_fixtures', fixture_id::VARCHAR FROM raw_fixtures
    UNION ALL SELECT 'weekly_pulls', fixture_id || '/' || pulled_at FROM weekly_pulls
    UNION ALL SELECT 'teams', team_id::VARCHAR FROM teams
    UNION ALL SELECT 'leagues', league_id::VARCHAR FROM leagues
    UNION ALL SELECT 'seasons', league_id || '/' || season FROM seasons
    UNION ALL SELECT 'team_market_values', team_id || '/' || season FROM team_market_values
    UNION ALL
    SELECT 'fact_standings', concat_ws('/', league_id, season, standings_type_id, round, team_id)
    FROM fact_standings
    UNION ALL
    SELECT 'append_new_standings',
        concat_ws('/', league_id, season, standings_type_id, round, team_position)
    FROM append_new_standings
), counted AS (
    SELECT check_name, key, count(*) AS n FROM keyed GROUP BY ALL
)
SELECT check_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM (
    SELECT unnest(['raw_fixtures', 'weekly_pulls', 'teams', 'leagues', 'seasons',
        'team_market_values', 'fact_standings', 'append_new_standings']) AS check_name)
LEFT JOIN counted USING (check_name)
GROUP BY check_name
