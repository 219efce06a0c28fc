SELECT fixture_id, finding, league_id, season, league_round AS round,
    goals_home || ':' || goals_away AS score, fixture_status_short
FROM (
    SELECT * REPLACE (round AS league_round), unnest([
        if(coalesce(fixture_status_short, '') NOT IN ('FT', 'AET', 'PEN'), 'not_played_out', NULL),
        if(coalesce(teams_home_winner, false) <> (result = 1)
            OR coalesce(teams_away_winner, false) <> (result = 2), 'winner_flag', NULL),
        if(goals_home < 0 OR goals_away < 0 OR score_halftime_home < 0 OR score_halftime_away < 0,
            'negative_goals', NULL),
        if(score_halftime_home > goals_home OR score_halftime_away > goals_away,
            'halftime_above_final', NULL),
        if(goals_home::BIGINT - score_fulltime_home <> coalesce(score_extratime_home, 0)
            OR goals_away::BIGINT - score_fulltime_away <> coalesce(score_extratime_away, 0),
            'fulltime_differs', NULL)]) AS finding
    FROM parsed_fixtures
    WHERE is_history AND is_match
)
WHERE finding IS NOT NULL
