WITH wide AS (
    PIVOT (FROM team_draw_performance)
    ON season IN (2018, 2019, 2020, 2021, 2022)
    USING max(table_pos) AS table_pos, max(draws_pcts) AS draws_pcts,
        max(no_draw_max) AS no_draw_max, max(no_draw_mean) AS no_draw_mean,
        max(draw_max) AS draw_max, max(draw_mean) AS draw_mean,
        max(goals_mean) AS goals_mean, max(goals_diff) AS goals_diff
    GROUP BY league_id, team_id
), totals AS (
    FROM team_draw_totals JOIN run_figures USING (league_id, team_id) WHERE season IS NULL
)
SELECT league_id, team_id, coalesce(COLUMNS('^(\d+)_(.*)$'), 0) AS "\2_\1", draws_pcts_total,
    no_draw_max AS no_draw_max_total, no_draw_mean AS no_draw_mean_total,
    draw_max AS draw_max_total, draw_mean AS draw_mean_total
FROM wide LEFT JOIN totals USING (league_id, team_id)
