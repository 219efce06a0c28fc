WITH usable AS (
    SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.response[*]') AS elements
    FROM api_responses
    WHERE status_code = 200
), listed AS (
    SELECT response_id, generate_subscripts(elements, 1) AS element_no, unnest(elements) AS e
    FROM usable
)
SELECT response_id, element_no::INTEGER AS element_no,
    try_cast(e ->> '$.fixture.id' AS BIGINT) AS fixture_id,
    nullif(e ->> '$.fixture.referee', '') AS fixture_referee,
    nullif(e ->> '$.fixture.timezone', '') AS fixture_timezone,
    nullif(e ->> '$.fixture.date', '') AS fixture_date,
    try_cast(e ->> '$.fixture.timestamp' AS BIGINT) AS fixture_timestamp,
    try_cast(e ->> '$.fixture.periods.first' AS BIGINT) AS fixture_periods_first,
    try_cast(e ->> '$.fixture.periods.second' AS BIGINT) AS fixture_periods_second,
    try_cast(e ->> '$.fixture.venue.id' AS BIGINT) AS fixture_venue_id,
    nullif(e ->> '$.fixture.venue.name', '') AS fixture_venue_name,
    nullif(e ->> '$.fixture.venue.city', '') AS fixture_venue_city,
    nullif(e ->> '$.fixture.status.long', '') AS fixture_status_long,
    nullif(e ->> '$.fixture.status.short', '') AS fixture_status_short,
    try_cast(e ->> '$.fixture.status.elapsed' AS INTEGER) AS fixture_status_elapsed,
    try_cast(e ->> '$.league.id' AS BIGINT) AS league_id,
    nullif(e ->> '$.league.name', '') AS league_name,
    nullif(e ->> '$.league.country', '') AS league_country,
    nullif(e ->> '$.league.logo', '') AS league_logo,
    nullif(e ->> '$.league.flag', '') AS league_flag,
    try_cast(e ->> '$.league.season' AS INTEGER) AS league_season,
    nullif(e ->> '$.league.round', '') AS league_round,
    try_cast(e ->> '$.teams.home.id' AS BIGINT) AS teams_home_id,
    nullif(e ->> '$.teams.home.name', '') AS teams_home_name,
    nullif(e ->> '$.teams.home.logo', '') AS teams_home_logo,
    try_cast(e ->> '$.teams.home.winner' AS BOOLEAN) AS teams_home_winner,
    try_cast(e ->> '$.teams.away.id' AS BIGINT) AS teams_away_id,
    nullif(e ->> '$.teams.away.name', '') AS teams_away_name,
    nullif(e ->> '$.teams.away.logo', '') AS teams_away_logo,
    try_cast(e ->> '$.teams.away.winner' AS BOOLEAN) AS teams_away_winner,
    try_cast(e ->> '$.goals.home' AS INTEGER) AS goals_home,
    try_cast(e ->> '$.goals.away' AS INTEGER) AS goals_away,
    try_cast(e ->> '$.score.halftime.home' AS INTEGER) AS score_halftime_home,
    try_cast(e ->> '$.score.halftime.away' AS INTEGER) AS score_halftime_away,
    try_cast(e ->> '$.score.fulltime.home' AS INTEGER) AS score_fulltime_home,
    try_cast(e ->> '$.score.fulltime.away' AS INTEGER) AS score_fulltime_away,
    try_cast(e ->> '$.score.extratime.home' AS INTEGER) AS score_extratime_home,
    try_cast(e ->> '$.score.extratime.away' AS INTEGER) AS score_extratime_away,
    try_cast(e ->> '$.score.penalty.home' AS INTEGER) AS score_penalty_home,
    try_cast(e ->> '$.score.penalty.away' AS INTEGER) AS score_penalty_away
FROM listed
