SELECT team_id, season, total_market_value
FROM load_market_values
WHERE total_market_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id, season ORDER BY line_id DESC) = 1
