WITH stored (table_name, row_count, control) AS (
    SELECT 'dim_league_season', count(*), sum(rounds) FROM dim_league_season
    UNION ALL SELECT 'dim_team', count(*), sum(length(team_name)) FROM teams
    UNION ALL SELECT 'dim_fixtures', count(*), sum(day(fixture_date_utc)) FROM dim_fixtures
    UNION ALL SELECT 'dim_standings_type', 3, 1 + 2 + 3
    UNION ALL SELECT 'fact_standings', count(*), sum(team_position * pts) FROM fact_standings
    UNION ALL SELECT 'current_standings', count(*), sum(team_position * pts) FROM current_standings
    UNION ALL
    SELECT 'fact_results', count(*),
        sum(fulltime_goals_total + no_draw_home + draw_home + no_draw_away + draw_away)
    FROM fact_results
)
SELECT table_name, row_count, coalesce(control, 0)::BIGINT AS control_sum FROM stored
