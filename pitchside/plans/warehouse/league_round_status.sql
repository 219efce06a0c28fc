WITH latest AS (
    SELECT league_id, season, round FROM fact_results
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY season DESC, round DESC) = 1
)
SELECT league_id, season AS current_season, round AS current_round,
    if(rounds <= round, rounds, round + 1) AS next_round
FROM latest LEFT JOIN seasons USING (league_id, season)
