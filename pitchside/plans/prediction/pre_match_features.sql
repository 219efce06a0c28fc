WITH known AS (
    SELECT s.fixture_id, s.team_id,
        count(m.fixture_id) AS mp,
        count(*) FILTER (m.gf = m.ga) AS draws,
        3 * count(*) FILTER (m.gf > m.ga) + count(*) FILTER (m.gf = m.ga) AS pts,
        coalesce(sum(m.gf), 0)::BIGINT AS gf,
        coalesce(sum(m.ga), 0)::BIGINT AS ga,
        length(regexp_extract(
            string_agg(if(m.gf <> m.ga, 'N', '-'), '' ORDER BY m.fixture_date, m.fixture_id), 'N*$'
        )) AS no_draw_series,
        max(total_market_value) AS market_value
    FROM (SELECT *, unnest([teams_home_id, teams_away_id]) AS team_id FROM fixture_schedule) s
    LEFT JOIN team_match_rows m ON m.league_id = s.league_id AND m.season = s.league_season
        AND m.team_id = s.team_id AND m.fixture_date < s.fixture_date
    LEFT JOIN squad_values v ON v.team_id = s.team_id AND v.season = s.league_season
    GROUP BY s.fixture_id, s.team_id
)
SELECT s.fixture_id, league_id, league_season AS season, league_round AS round, fixture_date,
    teams_home_id AS team_home_id, teams_away_id AS team_away_id,
    h.mp AS home_mp, h.draws AS home_draws, h.pts AS home_pts, h.gf AS home_gf, h.ga AS home_ga,
    h.no_draw_series AS home_no_draw_series, h.market_value AS home_market_value,
    a.mp AS away_mp, a.draws AS away_draws, a.pts AS away_pts, a.gf AS away_gf, a.ga AS away_ga,
    a.no_draw_series AS away_no_draw_series, a.market_value AS away_market_value,
    match_result
FROM fixture_schedule s
JOIN known h ON h.fixture_id = s.fixture_id AND h.team_id = teams_home_id
JOIN known a ON a.fixture_id = s.fixture_id AND a.team_id = teams_away_id
LEFT JOIN match_results r ON r.fixture_id = s.fixture_id
