SELECT league_id, team_id, team_name, count(*) AS matches,
    min(season) AS first_season, max(season) AS last_season,
    count(*) OVER (PARTITION BY league_id, team_name) AS ids_for_name,
    count(*) OVER (PARTITION BY league_id, team_id) AS names_for_id
FROM team_match_rows
WHERE team_name IS NOT NULL
GROUP BY league_id, team_id, team_name
