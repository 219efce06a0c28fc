-- Each league season with a match in the history or a pull, and its first round without one.
SELECT pulled_at, is_history, league_id, season, count(*) AS played, max(round) AS last_round,
    list_min([n FOR n IN range(1, 101) IF NOT list_contains(list(round), n)])::INTEGER
        AS first_empty_round
FROM parsed_matches
GROUP BY pulled_at, is_history, league_id, season
