SELECT m.league_id, abs(h.team_position - a.team_position) AS table_gap,
    count(*) AS matches,
    count(*) FILTER (match_result = 0) AS draws,
    count(*) FILTER (match_result = if(h.team_position < a.team_position, 1, 2)) AS favourite_wins,
    count(*) FILTER (match_result = 0) / count(*) AS draw_share
FROM clean_matches m
JOIN standings_by_round h ON h.league_id = m.league_id AND h.season = league_season
    AND h.round = league_round - 1 AND h.team_id = teams_home_id
JOIN standings_by_round a ON a.league_id = m.league_id AND a.season = league_season
    AND a.round = league_round - 1 AND a.team_id = teams_away_id
GROUP BY ALL
