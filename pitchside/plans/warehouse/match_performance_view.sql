WITH standing AS (
    SELECT fixture_id, team_id = team_home_id AS is_home, team_position, d, gd, pts,
        (200 * d + mp) // (2 * mp) / 100 AS draw_share
    FROM (SELECT *, unnest([team_home_id, team_away_id]) AS team_id FROM fact_results)
    JOIN standings_by_round USING (league_id, season, round, team_id)
)
SELECT league_id, f.* EXCLUDE (league_id, halftime_goals_total, fulltime_goals_total),
    h.team_position AS team_home_table_pos, h.d AS team_home_draws,
    h.gd AS team_home_goals_diff, h.pts AS team_home_pts,
    a.team_position AS team_away_table_pos, a.d AS team_away_draws,
    a.gd AS team_away_goals_diff, a.pts AS team_away_pts,
    abs(h.team_position - a.team_position) AS table_pos_diff,
    h.draw_share AS draw_home_pcts, a.draw_share AS draw_away_pcts
FROM fact_results f
LEFT JOIN standing h ON h.fixture_id = f.fixture_id AND h.is_home
LEFT JOIN standing a ON a.fixture_id = f.fixture_id AND NOT a.is_home
