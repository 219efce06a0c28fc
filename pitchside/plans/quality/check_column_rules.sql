WITH counted AS (
    SELECT 'fixtures' AS table_name, count(*) AS row_count, [
        ('fixture_id', 'not_null', count(*) - count(fixture_id)),
        ('fixture_timestamp', 'max_length', count(*) FILTER (length(fixture_timestamp) > 50)),
        ('league_name', 'max_length', count(*) FILTER (length(league_name) > 100)),
        ('league_country', 'max_length', count(*) FILTER (length(league_country) > 100)),
        ('teams_home_name', 'max_length', count(*) FILTER (length(teams_home_name) > 50)),
        ('teams_away_name', 'max_length', count(*) FILTER (length(teams_away_name) > 50))] AS rules
    FROM fixture_schedule
    UNION ALL
    SELECT 'dim_team', count(*), [
        ('team_id', 'not_null', count(*) - count(team_id)),
        ('team_name', 'max_length', count(*) FILTER (length(team_name) > 50))]
    FROM teams
    UNION ALL
    SELECT 'dim_league_season', count(*), [
        ('league_level', 'not_null', count(*) - count(league_level)),
        ('start_date', 'not_null', count(*) - count(start_date)),
        ('end_date', 'not_null', count(*) - count(end_date)),
        ('league_name', 'max_length', count(*) FILTER (length(league_name) > 100)),
        ('league_country', 'max_length', count(*) FILTER (length(league_country) > 100)),
        ('season_info', 'max_length', count(*) FILTER (length(season_info) > 9))]
    FROM dim_league_season
)
SELECT table_name, line[1] AS column_name, line[2] AS rule_name, row_count, line[3] AS violations
FROM (SELECT *, unnest(rules) AS line FROM counted)
