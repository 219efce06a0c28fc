SELECT league_id,
    first(league_name ORDER BY fixture_date, fixture_id) AS league_name,
    first(league_country ORDER BY fixture_date, fixture_id) AS league_country,
    array_to_string(list_sort(list(DISTINCT league_season)), ', ') AS seasons,
    list_unique(list(teams_home_id) || list(teams_away_id))::BIGINT AS team_count,
    count(*) AS matches,
    count(*) FILTER (match_result = 0) AS draws,
    draws / matches AS draw_score
FROM clean_matches
GROUP BY league_id
