-- Where each league season was last seen: in its newest pull, or else in the history.
SELECT league_id, season, season AS league_season, max(pulled_at) AS pulled_at
FROM parsed_fixtures
GROUP BY ALL
