WITH sides AS (
    SELECT league_id, match_result = 0 AS is_draw,
        avg((match_result = 0)::INTEGER) OVER (PARTITION BY league_id) AS league_share,
        unnest([no_draw_home, no_draw_away]) AS no_draw_series
    FROM clean_matches JOIN restored_draw_series USING (fixture_id)
)
SELECT league_id, no_draw_series, count(*) AS cases, count(*) FILTER (is_draw) AS draws,
    draws / cases AS draw_share, draw_share / nullif(max(league_share), 0) AS lift
FROM sides
GROUP BY league_id, no_draw_series
