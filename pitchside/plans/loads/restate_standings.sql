SELECT t.* EXCLUDE (pulled_at, is_history, team_name), if(is_history, NULL, pulled_at) AS pulled_at
FROM all_tables t JOIN last_pulls USING (league_id, season, pulled_at)
WHERE round < 100
