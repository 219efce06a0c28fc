SELECT league_id, halftime_match_result AS halftime_score, count(*) AS matches,
    count(*) FILTER (match_result = 1) AS home_wins,
    count(*) FILTER (match_result = 0) AS draws,
    count(*) FILTER (match_result = 2) AS away_wins,
    draws / matches AS draw_share
FROM clean_matches
WHERE fixture_id IN (
    SELECT fixture_id FROM raw_fixtures
    WHERE score_halftime_home IS NOT NULL AND score_halftime_away IS NOT NULL)
GROUP BY league_id, halftime_match_result
