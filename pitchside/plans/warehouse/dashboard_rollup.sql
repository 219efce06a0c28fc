WITH placed AS (
    SELECT *, coalesce(league_country, 'unknown') AS country
    FROM fact_results LEFT JOIN leagues USING (league_id)
)
SELECT CASE grouping(country, league_id, season)
        WHEN 0 THEN 'season' WHEN 1 THEN 'league' WHEN 3 THEN 'country' ELSE 'all' END AS grain,
    country, league_id, season, count(*) AS matches,
    count(*) FILTER (match_result = 1) AS home_wins,
    count(*) FILTER (match_result = 0) AS draws,
    count(*) FILTER (match_result = 2) AS away_wins,
    coalesce(sum(fulltime_goals_total), 0)::BIGINT AS goals,
    coalesce(list_unique(list(team_home_id) || list(team_away_id)), 0)::BIGINT AS team_count,
    draws / nullif(matches, 0) AS draw_share
FROM placed
GROUP BY ROLLUP (country, league_id, season)
