SELECT league_id, season, team_id, if(is_home, gf || ':' || ga, ga || ':' || gf) AS score,
    count(*) FILTER (is_home) AS home_scores,
    count(*) FILTER (NOT is_home) AS away_scores
FROM team_match_rows
GROUP BY ALL
