SELECT s.* EXCLUDE (pulled_at, is_history), if(is_history, NULL, pulled_at) AS pulled_at
FROM parsed_schedules s JOIN last_pulls USING (league_id, league_season, pulled_at)
