WITH stays AS (
    SELECT team_id, league_season AS season, league_id
    FROM (SELECT *, unnest([teams_home_id, teams_away_id]) AS team_id FROM fixture_schedule)
    GROUP BY team_id, league_season, league_id
    QUALIFY row_number() OVER (
        PARTITION BY team_id, league_season ORDER BY count(*) DESC, league_id) = 1
), described AS (
    SELECT * FROM stays
    LEFT JOIN team_draw_performance USING (league_id, season, team_id)
    LEFT JOIN leagues USING (league_id)
)
SELECT b.team_id, b.season, a.league_id AS from_league_id, b.league_id AS to_league_id,
    CASE sign(b.league_level::BIGINT - a.league_level)
        WHEN -1 THEN 'promoted' WHEN 1 THEN 'relegated' WHEN 0 THEN 'same_level'
        ELSE 'unknown' END AS move,
    a.table_pos AS from_position, a.draws_pcts AS from_draws_pcts,
    b.table_pos AS to_position, b.draws_pcts AS to_draws_pcts
FROM described a JOIN described b
    ON a.team_id = b.team_id AND a.season::BIGINT + 1 = b.season AND a.league_id <> b.league_id
