-- Each team's draws over all seasons, in the leagues that have more than one.
SELECT league_id, team_id, count(*) FILTER (gf = ga) AS draws_total, count(*) AS match_num_total,
    round_even(10000 * draws_total / match_num_total, 0) / 100 AS draws_pcts_total
FROM team_match_rows
WHERE league_id IN (
    SELECT league_id FROM clean_matches GROUP BY ALL HAVING count(DISTINCT league_season) > 1)
GROUP BY league_id, team_id
