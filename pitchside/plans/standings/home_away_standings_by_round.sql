SELECT league_id, season, if(standings_type_id = 2, 'home', 'away') AS spot, round,
    team_id, team_position, mp, w, d, l, gf, ga, gd, pts
FROM fact_standings
WHERE standings_type_id > 1
