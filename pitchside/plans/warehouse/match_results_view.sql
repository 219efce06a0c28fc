SELECT fixture_id, league_id, fixture_date_utc,
    h.team_name AS team_home_name, a.team_name AS team_away_name, season, round,
    concat(goals_home, ':', goals_away) AS match_result
FROM dim_fixtures LEFT JOIN (
    (FROM fact_results)
    JOIN teams h ON h.team_id = team_home_id
    JOIN teams a ON a.team_id = team_away_id
) USING (fixture_id)
