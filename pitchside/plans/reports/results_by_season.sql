WITH counted AS (
    SELECT league_id, result AS match_result, season, sum(hit)::BIGINT AS hits,
        round_even(10000 * sum(hit) / count(*), 0) / 100 AS pcts
    FROM result_cases GROUP BY league_id, result, ROLLUP (season)
)
SELECT league_id, match_result,
    coalesce(max(hits) FILTER (season = 2018), 0) AS count_2018,
    max(pcts) FILTER (season = 2018) AS pcts_2018,
    coalesce(max(hits) FILTER (season = 2019), 0) AS count_2019,
    max(pcts) FILTER (season = 2019) AS pcts_2019,
    coalesce(max(hits) FILTER (season = 2020), 0) AS count_2020,
    max(pcts) FILTER (season = 2020) AS pcts_2020,
    coalesce(max(hits) FILTER (season = 2021), 0) AS count_2021,
    max(pcts) FILTER (season = 2021) AS pcts_2021,
    coalesce(max(hits) FILTER (season = 2022), 0) AS count_2022,
    max(pcts) FILTER (season = 2022) AS pcts_2022,
    max(hits) FILTER (season IS NULL) AS count_total,
    max(pcts) FILTER (season IS NULL) AS pcts_total
FROM counted
GROUP BY league_id, match_result
