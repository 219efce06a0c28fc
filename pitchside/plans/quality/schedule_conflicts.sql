SELECT league_id, league_season AS season, team_id,
    if(grouping(league_round) = 0, 'same_round', 'same_kickoff') AS conflict,
    league_round AS round, fixture_date, count(*) AS fixtures,
    min(fixture_id) AS first_fixture_id, max(fixture_id) AS last_fixture_id
FROM (SELECT *, unnest([teams_home_id, teams_away_id]) AS team_id FROM fixture_schedule)
GROUP BY league_id, league_season, team_id, GROUPING SETS ((league_round), (fixture_date))
HAVING count(*) > 1
