SELECT * EXCLUDE (run_no, last_date) FROM numbered_runs
