SELECT league_id, season, standings_type_id, round, team_id,
    CASE WHEN f.mp IS NULL THEN 'stored_only'
         WHEN [s.mp, s.w, s.d, s.l, s.gf, s.ga] <> [f.mp, f.w, f.d, f.l, f.gf, f.ga] THEN 'totals'
         WHEN s.team_position <> f.team_position THEN 'position' END AS finding,
    s.team_position AS stored_position, s.pts AS stored_pts,
    f.team_position AS fresh_position, f.pts AS fresh_pts
FROM append_new_standings s
LEFT JOIN restate_standings f USING (league_id, season, standings_type_id, round, team_id)
WHERE finding IS NOT NULL
