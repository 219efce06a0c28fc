WITH derived AS (
    SELECT 'fixtures' AS dataset, league_id, league_season AS season, league_round AS control
    FROM fixture_schedule
    UNION ALL
    SELECT 'results', league_id, season, fulltime_goals_total FROM fact_results
    UNION ALL
    SELECT 'draw_series', league_id, season, no_draw_home + draw_home + no_draw_away + draw_away
    FROM fact_results
    UNION ALL
    SELECT ['league_table', 'league_table_home', 'league_table_away'][standings_type_id],
        league_id, season, team_position * pts
    FROM fact_standings
)
SELECT dataset, league_id, season, count(*) AS row_count, sum(control)::BIGINT AS control_sum
FROM derived
GROUP BY ALL
