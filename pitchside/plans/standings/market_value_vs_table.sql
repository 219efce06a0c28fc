SELECT league_id, season, team_id, team_position, pts, total_market_value,
    rank() OVER (PARTITION BY league_id, season ORDER BY total_market_value DESC) AS value_rank,
    rank() OVER (PARTITION BY league_id, season ORDER BY team_position) AS table_rank,
    value_rank - table_rank AS places_gained,
    total_market_value / nullif(pts, 0) AS value_per_point
FROM league_table JOIN squad_values USING (team_id, season)
