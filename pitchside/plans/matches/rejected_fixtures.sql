SELECT fixture_id, league_id, league_season, league_round, fixture_date,
    CASE WHEN contains(league_round, 'Regular Season') IS NOT true THEN 'other_stage'
         WHEN round IS NULL THEN 'bad_round'
         WHEN kickoff IS NULL THEN 'bad_date'
         WHEN (teams_home_id <> teams_away_id) IS NOT true THEN 'bad_teams'
         WHEN goals_home IS NULL AND goals_away IS NULL THEN 'unplayed'
         ELSE 'half_score' END AS reason,
    copies
FROM parsed_fixtures
JOIN (SELECT fixture_id, count(*) AS copies FROM raw_fixtures GROUP BY ALL) USING (fixture_id)
WHERE is_history AND NOT is_match
