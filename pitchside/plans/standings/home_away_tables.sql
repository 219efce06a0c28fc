SELECT league_id, season, if(standings_type_id = 2, 'home', 'away') AS spot,
    team_id, team_name, team_position, mp, w, d, l, gf, ga, gd, pts
FROM all_tables
WHERE is_history AND round = 100 AND standings_type_id > 1
