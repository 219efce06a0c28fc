WITH entries AS (
    SELECT *, unnest(seasons) AS entry, generate_subscripts(seasons, 1) AS place
    FROM league_catalog
)
SELECT league_id, entry.season_year AS season, league_name, league_type, country_name,
    try_cast(regexp_extract(entry.start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(entry.end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date
FROM entries
WHERE entry.season_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league_id, entry.season_year ORDER BY place) = 1
