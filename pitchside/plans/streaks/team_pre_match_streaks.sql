SELECT * EXCLUDE (pulled_at, is_history) FROM scheduled_streaks WHERE is_history
