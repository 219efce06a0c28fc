WITH scores AS (
    SELECT league_id, league_season AS season, 'fulltime' AS scores_type,
        fulltime_match_result AS score
    FROM clean_matches
    UNION ALL
    SELECT league_id, league_season, 'halftime', halftime_match_result FROM clean_matches
    UNION ALL
    SELECT league_id, league_season, 'draw', fulltime_match_result FROM clean_matches
    WHERE match_result = 0
)
SELECT league_id, season, scores_type, score, count(*) AS score_count,
    round_even(
        10000 * count(*) / sum(count(*)) OVER (PARTITION BY league_id, season, scores_type), 0
    ) / 100 AS pcts
FROM scores
GROUP BY league_id, season, scores_type, score
