SELECT fixture_id, league_id, league_season AS season, league_round AS round,
    teams_home_id AS team_home_id, teams_away_id AS team_away_id,
    no_draw_home, draw_home, no_draw_away, draw_away,
    goals_home, goals_away, score_halftime_home, score_halftime_away,
    halftime_goals_total, fulltime_goals_total, match_result
FROM clean_matches JOIN restored_draw_series USING (fixture_id)
