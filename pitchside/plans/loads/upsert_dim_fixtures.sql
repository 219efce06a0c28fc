SELECT fixture_id, fixture_date AS fixture_date_utc, fixture_timestamp,
    if(is_history, NULL, s.pulled_at) AS pulled_at
FROM parsed_schedules s
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY s.pulled_at DESC) = 1
