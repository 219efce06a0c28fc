WITH wide AS (
    PIVOT (FROM team_draw_performance)
    ON season IN (2018, 2019, 2020, 2021, 2022)
    USING max(goals_mean) AS goals_mean, max(goals_diff) AS goals_diff
    GROUP BY league_id, team_id
)
SELECT league_id, team_id, coalesce(COLUMNS('^(\d+)_(.*)$'), 0) AS "\2_\1" FROM wide
