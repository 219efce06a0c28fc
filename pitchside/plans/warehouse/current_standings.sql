SELECT league_id, season, round, standings_type_id, team_position, team_id, team_name,
    mp, w, d, l, gf, ga, gd, pts
FROM fact_standings JOIN league_round_status USING (league_id) JOIN teams USING (team_id)
WHERE season = current_season AND round = current_round
