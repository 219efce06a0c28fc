-- Holds where no fixture of the first run is pulled in another league season as well.
WITH first_run AS (
    SELECT league_id, league_season AS season FROM weekly_pulls
    ORDER BY pulled_at DESC, league_id, league_season LIMIT 1
), facts AS (
    SELECT 1 AS run_no, * FROM fact_results ANTI JOIN first_run USING (league_id, season)
    UNION ALL SELECT 1, * FROM restore_then_weekly_load SEMI JOIN first_run USING (league_id, season)
    UNION ALL SELECT 2, * FROM restore_then_weekly_load
), lines AS (
    SELECT 1 AS run_no, * FROM updated_standings
    WHERE NOT is_pulled OR (league_id, season) IN (SELECT (league_id, season) FROM first_run)
    UNION ALL SELECT 2, * FROM updated_standings
)
SELECT run_no, league_id, season, count(fixture_id) AS fact_rows,
    coalesce(sum(fulltime_goals_total + no_draw_home + draw_home + no_draw_away + draw_away),
        0)::BIGINT AS fact_sum,
    count(team_id) AS standings_rows, coalesce(sum(team_position * pts), 0)::BIGINT AS standings_sum
FROM (FROM facts UNION ALL BY NAME FROM lines)
GROUP BY ALL
