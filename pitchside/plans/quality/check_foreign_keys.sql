WITH parents (parent, key) AS (
    SELECT 'team', [team_id] FROM teams
    UNION SELECT 'season', [league_id, season] FROM seasons
    UNION SELECT 'fixture', [fixture_id] FROM fixture_schedule
    UNION SELECT 'type', [unnest([1, 2, 3])]
), links (check_name, parent, key) AS (
    SELECT 'results_team_home', 'team', [team_home_id] FROM fact_results
    UNION ALL SELECT 'results_team_away', 'team', [team_away_id] FROM fact_results
    UNION ALL SELECT 'results_league_season', 'season', [league_id, season] FROM fact_results
    UNION ALL SELECT 'results_fixtures', 'fixture', [fixture_id] FROM fact_results
    UNION ALL SELECT 'standings_team', 'team', [team_id] FROM fact_standings
    UNION ALL SELECT 'standings_league_season', 'season', [league_id, season] FROM fact_standings
    UNION ALL SELECT 'standings_type', 'type', [standings_type_id] FROM fact_standings
)
SELECT check_name, count(l.key) AS row_count,
    count(l.key) FILTER (p.key IS NULL) AS orphan_rows,
    count(DISTINCT l.key) FILTER (p.key IS NULL) AS orphan_keys
FROM (
    SELECT unnest(['results_team_home', 'results_team_away', 'results_league_season',
        'results_fixtures', 'standings_team', 'standings_league_season', 'standings_type'])
        AS check_name)
LEFT JOIN links l USING (check_name)
LEFT JOIN parents p ON p.parent = l.parent AND p.key = l.key
GROUP BY check_name
