-- Every match three times: once for each result, with a hit of 1 if it ended that way.
SELECT league_id, league_season AS season, month(fixture_date) AS month,
    unnest(['draw', 'home_win', 'away_win']) AS result,
    (unnest([0, 1, 2]) = match_result)::INTEGER AS hit
FROM clean_matches
