SELECT league_id, season, team_id, team_name, team_position AS table_pos,
    round_even(10000 * d / mp, 0) / 100 AS draws_pcts,
    coalesce(no_draw_max, 0) AS no_draw_max, coalesce(no_draw_mean, 0) AS no_draw_mean,
    coalesce(draw_max, 0) AS draw_max, coalesce(draw_mean, 0) AS draw_mean,
    round_even(100 * (gf + ga) / mp, 0) / 100 AS goals_mean, gd AS goals_diff
FROM league_table LEFT JOIN run_figures USING (league_id, season, team_id)
