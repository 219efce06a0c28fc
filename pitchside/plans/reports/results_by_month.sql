WITH counted AS (
    SELECT league_id, result AS match_result, month, sum(hit)::BIGINT AS hits,
        round_even(10000 * sum(hit) / count(*), 0) / 100 AS pcts
    FROM result_cases GROUP BY league_id, result, month
)
SELECT league_id, match_result,
    coalesce(max(hits) FILTER (month = 1), 0) AS count_1,
    max(pcts) FILTER (month = 1) AS pcts_1,
    coalesce(max(hits) FILTER (month = 2), 0) AS count_2,
    max(pcts) FILTER (month = 2) AS pcts_2,
    coalesce(max(hits) FILTER (month = 3), 0) AS count_3,
    max(pcts) FILTER (month = 3) AS pcts_3,
    coalesce(max(hits) FILTER (month = 4), 0) AS count_4,
    max(pcts) FILTER (month = 4) AS pcts_4,
    coalesce(max(hits) FILTER (month = 5), 0) AS count_5,
    max(pcts) FILTER (month = 5) AS pcts_5,
    coalesce(max(hits) FILTER (month = 6), 0) AS count_6,
    max(pcts) FILTER (month = 6) AS pcts_6,
    coalesce(max(hits) FILTER (month = 7), 0) AS count_7,
    max(pcts) FILTER (month = 7) AS pcts_7,
    coalesce(max(hits) FILTER (month = 8), 0) AS count_8,
    max(pcts) FILTER (month = 8) AS pcts_8,
    coalesce(max(hits) FILTER (month = 9), 0) AS count_9,
    max(pcts) FILTER (month = 9) AS pcts_9,
    coalesce(max(hits) FILTER (month = 10), 0) AS count_10,
    max(pcts) FILTER (month = 10) AS pcts_10,
    coalesce(max(hits) FILTER (month = 11), 0) AS count_11,
    max(pcts) FILTER (month = 11) AS pcts_11,
    coalesce(max(hits) FILTER (month = 12), 0) AS count_12,
    max(pcts) FILTER (month = 12) AS pcts_12
FROM counted
GROUP BY league_id, match_result
