SELECT * EXCLUDE (pulled_at, is_history) FROM parsed_schedules WHERE is_history
