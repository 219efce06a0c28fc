WITH chosen AS (
    SELECT min(season) AS chosen_season
    FROM (SELECT DISTINCT season FROM league_table ORDER BY season DESC LIMIT 2)
)
SELECT league_id, season, team_id, mp AS match_num, d AS draws, table_pos, draws_pcts,
    no_draw_max, no_draw_mean, draw_max, draw_mean, goals_mean, goals_diff
FROM league_table JOIN team_draw_performance USING (league_id, season, team_id)
QUALIFY season = (FROM chosen) OR count(DISTINCT season) OVER (PARTITION BY league_id) = 1
