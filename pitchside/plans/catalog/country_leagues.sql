SELECT country_name, league_id, league_name, league_type,
    coalesce(list_unique([entry.season_year FOR entry IN seasons]), 0)::BIGINT AS season_count,
    count(*) OVER (PARTITION BY country_name) AS leagues_in_country
FROM (SELECT DISTINCT * FROM league_catalog)
WHERE country_name IS NOT NULL
