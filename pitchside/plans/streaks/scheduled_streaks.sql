-- The streaks before every scheduled fixture of the history and of each pull. A pull knows the
-- first pulled result of a fixture from the moment it was pulled.
WITH known AS (
    SELECT s.*, if(s.is_history, h.match_result, p.match_result) AS match_result
    FROM parsed_schedules s
    LEFT JOIN clean_matches h ON h.fixture_id = s.fixture_id
    LEFT JOIN results_keep_first p ON p.fixture_id = s.fixture_id AND p.pulled_at <= s.pulled_at
), sides AS (
    SELECT *, unnest([teams_home_id, teams_away_id]) AS team_id, unnest([true, false]) AS is_home,
        CASE WHEN match_result = 0 THEN 'D' WHEN match_result > 0 THEN 'N' ELSE '-' END AS letter
    FROM known
), spelled AS (
    SELECT *, coalesce(string_agg(letter, '') OVER (
        PARTITION BY pulled_at, league_id, league_season, team_id ORDER BY fixture_date, fixture_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS so_far
    FROM sides
)
SELECT pulled_at, is_history, league_id, league_season AS season, fixture_id, team_id, is_home,
    match_result,
    length(regexp_extract(so_far, 'N*$')) AS no_draw_series,
    length(regexp_extract(so_far, 'D*$')) AS draw_series
FROM spelled
