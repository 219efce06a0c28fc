SELECT * EXCLUDE (run_no, last_date)
FROM numbered_runs
QUALIFY row_number() OVER (
    PARTITION BY league_id, team_id, series_type ORDER BY run_length DESC, run_no) = 1
