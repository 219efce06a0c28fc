WITH wide AS (
    PIVOT (SELECT *, round_even(10000 * d / mp, 0) / 100 AS pcts FROM league_table)
    ON season IN (2018, 2019, 2020, 2021, 2022)
    USING max(d) AS draws, max(mp) AS match_num, max(pcts) AS draws_pcts
    GROUP BY league_id, team_id
)
SELECT league_id, team_id, coalesce(COLUMNS('^(\d+)_(.*)$'), 0) AS "\2_\1",
    draws_total, match_num_total, draws_pcts_total
FROM wide LEFT JOIN team_draw_totals USING (league_id, team_id)
