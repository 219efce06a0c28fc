WITH totals AS (
    SELECT league_id, scores_type, score, sum(score_count)::BIGINT AS score_count
    FROM correct_scores GROUP BY ALL
)
SELECT *,
    round_even(
        10000 * score_count / sum(score_count) OVER (PARTITION BY league_id, scores_type), 0
    ) / 100 AS pcts,
    rank() OVER (PARTITION BY league_id, scores_type ORDER BY score_count DESC) AS score_rank
FROM totals
