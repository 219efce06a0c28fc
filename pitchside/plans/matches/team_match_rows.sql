SELECT league_id, league_season AS season, league_round AS round, fixture_id, fixture_date,
    teams_home_id AS team_id, teams_home_name AS team_name, teams_away_id AS opponent_id,
    true AS is_home, goals_home AS gf, goals_away AS ga, match_result
FROM clean_matches
UNION ALL
SELECT league_id, league_season, league_round, fixture_id, fixture_date,
    teams_away_id, teams_away_name, teams_home_id, false, goals_away, goals_home, match_result
FROM clean_matches
