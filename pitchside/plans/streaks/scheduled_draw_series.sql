SELECT * EXCLUDE (pulled_at, is_history) FROM scheduled_series WHERE is_history
