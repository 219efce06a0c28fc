WITH loaded AS (
    SELECT dataset AS table_name, sum(row_count) AS stored, sum(control_sum) AS control
    FROM (
        SELECT unnest(['fixtures', 'results', 'draw_series',
            'league_table', 'league_table_home', 'league_table_away']) AS dataset)
    LEFT JOIN restore_history_files USING (dataset)
    GROUP BY dataset
    UNION ALL SELECT 'team', count(*), sum(length(team_name)) FROM teams
    UNION ALL SELECT 'season', count(*), sum(rounds) FROM seasons
    UNION ALL SELECT 'league', count(*), sum(league_level) FROM leagues
    UNION ALL SELECT 'team_market_value', count(*), sum(squad) FROM load_market_values
), rejected AS (
    SELECT 'team_market_value' AS table_name, count(*) AS refused
    FROM team_market_values ANTI JOIN load_market_values USING (line_id)
)
SELECT table_name,
    (coalesce(stored, 0) + coalesce(refused, 0))::BIGINT AS rows_read,
    coalesce(stored, 0)::BIGINT AS rows_loaded,
    coalesce(refused, 0) AS rows_rejected,
    coalesce(control, 0)::BIGINT AS control_sum
FROM loaded LEFT JOIN rejected USING (table_name)
