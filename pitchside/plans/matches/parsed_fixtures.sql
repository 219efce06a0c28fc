-- The distinct rows of the history and of every pull, with the outcome of each cleaning rule.
-- The history counts as a pull that precedes all others.
WITH landed AS (
    SELECT DISTINCT *, TIMESTAMP '-infinity' AS pulled_at, true AS is_history FROM raw_fixtures
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS is_history FROM weekly_pulls
), parsed AS (
    SELECT *,
        league_season AS season,
        CASE WHEN regexp_full_match(trim(right(league_round, 2), ' '), '[0-9]+')
            THEN nullif(try_cast(right(league_round, 2) AS INTEGER), 0) END AS round,
        CASE WHEN regexp_full_match(
                fixture_date,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN try_strptime(fixture_date[1:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(
                if(fixture_date[20] = '-', -1, 1) * (60 * try_cast(fixture_date[21:22] AS INTEGER)
                    + try_cast(fixture_date[24:25] AS INTEGER))) END AS kickoff,
        CASE WHEN goals_home > goals_away THEN 1
             WHEN goals_home < goals_away THEN 2
             WHEN goals_home = goals_away THEN 0 END AS result
    FROM landed
)
SELECT *,
    coalesce(contains(league_round, 'Regular') AND round IS NOT NULL AND kickoff IS NOT NULL
        AND teams_home_id <> teams_away_id, false) AS is_scheduled,
    is_scheduled AND contains(league_round, 'Regular Season') AND result IS NOT NULL AS is_match
FROM parsed
