SELECT fixture_id, fixture_date, fixture_timestamp,
    league_id, league_name, league_country, league_season, league_round,
    teams_home_id, teams_home_name, teams_home_winner,
    teams_away_id, teams_away_name, teams_away_winner,
    goals_home, goals_away, score_halftime_home, score_halftime_away,
    halftime_goals_total, fulltime_goals_total, match_result,
    score_halftime_home || ':' || score_halftime_away AS halftime_match_result,
    goals_home || ':' || goals_away AS fulltime_match_result
FROM parsed_matches
WHERE is_history
