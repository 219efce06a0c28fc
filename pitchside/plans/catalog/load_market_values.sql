WITH trimmed AS (
    SELECT line_id, team_id, nullif(trim(COLUMNS(* EXCLUDE (line_id, team_id)), ' '), '')
    FROM team_market_values
), typed AS (
    SELECT line_id, team_id,
        try_cast(t.season AS SMALLINT)::INTEGER AS season,
        try_cast(t.squad AS SMALLINT)::INTEGER AS squad,
        try_cast(t.age AS DECIMAL(3, 1)) AS age,
        try_cast(t.foreigners AS SMALLINT)::INTEGER AS foreigners,
        try_cast(t.market_value AS BIGINT) AS market_value,
        try_cast(t.total_market_value AS BIGINT) AS total_market_value,
        list_count([t.season, t.squad, t.age, t.foreigners, t.market_value, t.total_market_value])
            AS filled
    FROM trimmed t
    WHERE regexp_full_match(
            concat(t.season, t.squad, t.foreigners, t.market_value, t.total_market_value), '[0-9]*')
        AND regexp_full_match(coalesce(t.age, '0'), '[0-9]+(\.[0-9]+)?')
)
SELECT * EXCLUDE (filled) FROM typed
WHERE filled = list_count([season, squad, age, foreigners, market_value, total_market_value])
