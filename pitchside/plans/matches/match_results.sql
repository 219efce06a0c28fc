SELECT fixture_id, teams_home_winner, teams_away_winner, goals_home, goals_away,
    score_halftime_home, score_halftime_away, halftime_goals_total, fulltime_goals_total,
    match_result
FROM clean_matches
