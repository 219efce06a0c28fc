-- Run lengths per team and season; a null season stands for all seasons together.
SELECT league_id, season, team_id,
    coalesce(max(run_length) FILTER (series_type = 0), 0) AS no_draw_max,
    coalesce(round_even(avg(100 * run_length) FILTER (series_type = 0), 0), 0) / 100
        AS no_draw_mean,
    coalesce(max(run_length) FILTER (series_type = 1), 0) AS draw_max,
    coalesce(round_even(avg(100 * run_length) FILTER (series_type = 1), 0), 0) / 100 AS draw_mean
FROM team_result_runs
GROUP BY league_id, team_id, ROLLUP (season)
