SELECT fixture_id, s.league_id, s.fixture_date AS fixture_date_utc,
    h.team_name AS team_home_name, a.team_name AS team_away_name,
    s.league_season AS season, s.league_round AS round,
    coalesce(fulltime_match_result, ':') AS match_result
FROM fixture_schedule s
JOIN league_round_status r
    ON r.league_id = s.league_id AND current_season = s.league_season
    AND next_round = s.league_round
LEFT JOIN teams h ON h.team_id = s.teams_home_id
LEFT JOIN teams a ON a.team_id = s.teams_away_id
LEFT JOIN clean_matches USING (fixture_id)
