-- Every run, with its number among the team's runs in the league and its last match's date.
WITH marked AS (
    SELECT *, (match_result = 0)::INTEGER AS series_type,
        (match_result = 0) IS DISTINCT FROM lag(match_result = 0) OVER (
            PARTITION BY league_id, team_id ORDER BY fixture_date, fixture_id) AS starts_run
    FROM team_match_rows
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (
        PARTITION BY league_id, team_id ORDER BY fixture_date, fixture_id) AS run_no
    FROM marked
), formed AS (
    SELECT league_id, team_id, series_type, run_no,
        first(fixture_id ORDER BY fixture_date, fixture_id) AS first_fixture_id,
        last(season ORDER BY fixture_date, fixture_id) AS season,
        count(*) AS run_length,
        strftime(min(fixture_date), '%Y-%m-%d') AS first_day,
        max(fixture_date) AS last_date
    FROM numbered
    GROUP BY league_id, team_id, series_type, run_no
)
SELECT * EXCLUDE (first_day), if(run_no = 1, 'NoData', first_day) || '__'
    || lead(first_day, 1, 'ToDate') OVER (PARTITION BY league_id, team_id ORDER BY run_no)
    AS from_to_date
FROM formed
