SELECT * EXCLUDE (standings_type_id) FROM fact_standings WHERE standings_type_id = 1
