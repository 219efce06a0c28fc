SELECT league_id, team_id, series_type, count(*) AS runs,
    round_even(100 * sum(run_length) / count(*), 0) / 100 AS mean_length
FROM team_result_runs
GROUP BY ALL
