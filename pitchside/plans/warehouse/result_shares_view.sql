SELECT league_id, league_name, league_country, season, result AS match_result,
    (200 * sum(hit) + count(*)) // (2 * count(*)) / 100 AS results_pcts
FROM result_cases LEFT JOIN leagues USING (league_id)
WHERE league_id IN (SELECT league_id FROM seasons)
GROUP BY league_id, league_name, league_country, season, result
HAVING sum(hit) > 0
