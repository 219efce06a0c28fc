SELECT * EXCLUDE (is_history)
FROM scheduled_series
WHERE NOT is_history
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY fixture_id)
