WITH counted AS (
    SELECT league_id, team_id, count(*) FILTER (gf = ga) AS draws, count(*) AS match_num,
        match_num - draws AS non_draws,
        round_even(10000 * draws / match_num, 0) / 100 AS draws_pcts
    FROM team_match_rows GROUP BY league_id, team_id
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, measure) AS places,
        row_number() OVER (
            PARTITION BY league_id, measure
            ORDER BY if(measure = 'count', draws, draws_pcts) DESC, team_id) AS place
    FROM (SELECT *, unnest(['count', 'pcts']) AS measure FROM counted)
)
SELECT league_id, measure, list_end, place, team_id, draws, match_num, non_draws, draws_pcts
FROM (SELECT *, unnest(['top', 'bottom']) AS list_end FROM placed)
WHERE if(list_end = 'top', place <= 15, place > places - 15)
