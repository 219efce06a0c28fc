-- The standings of a restored store after all pulls: the stored lines, and the pulled ones they lack.
SELECT *, false AS is_pulled FROM fact_standings
UNION ALL BY NAME
SELECT * EXCLUDE (pulled_at), true AS is_pulled
FROM append_new_standings
ANTI JOIN fact_standings USING (league_id, season, standings_type_id, round, team_id)
