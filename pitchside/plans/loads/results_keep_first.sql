SELECT fixture_id, pulled_at, teams_home_winner, teams_away_winner, goals_home, goals_away,
    score_halftime_home, score_halftime_away, halftime_goals_total, fulltime_goals_total,
    match_result,
    count(*) OVER fixture AS versions,
    count(DISTINCT (goals_home, goals_away)) OVER fixture > 1 AS was_amended
FROM parsed_matches
WHERE NOT is_history
WINDOW fixture AS (PARTITION BY fixture_id)
QUALIFY pulled_at = min(pulled_at) OVER fixture
