-- The scheduled fixtures of the history and of every pull.
SELECT fixture_id, kickoff AS fixture_date, fixture_timestamp::VARCHAR AS fixture_timestamp,
    league_id, league_name, league_country, league_season, round AS league_round,
    teams_home_id, teams_home_name, teams_away_id, teams_away_name, pulled_at, is_history
FROM parsed_fixtures
WHERE is_scheduled
