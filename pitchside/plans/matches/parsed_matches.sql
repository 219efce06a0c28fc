-- The played matches of the history and of every pull.
SELECT * REPLACE (
        kickoff AS fixture_date,
        round AS league_round,
        coalesce(score_halftime_home, 0) AS score_halftime_home,
        coalesce(score_halftime_away, 0) AS score_halftime_away),
    coalesce(score_halftime_home, 0)::BIGINT + coalesce(score_halftime_away, 0)
        AS halftime_goals_total,
    goals_home::BIGINT + goals_away AS fulltime_goals_total,
    result AS match_result
FROM parsed_fixtures
WHERE is_match
