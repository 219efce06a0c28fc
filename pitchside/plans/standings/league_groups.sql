WITH RECURSIVE links AS (
    SELECT league_id, league_season AS season, teams_home_id AS team_id, teams_away_id AS other
    FROM fixture_schedule
    UNION
    SELECT league_id, league_season, teams_away_id, teams_home_id FROM fixture_schedule
), reachable AS (
    SELECT DISTINCT league_id, season, team_id, team_id AS other FROM links
    UNION
    SELECT r.league_id, r.season, r.team_id, l.other
    FROM reachable r JOIN links l
        ON l.league_id = r.league_id AND l.season = r.season AND l.team_id = r.other
), grouped AS (
    SELECT league_id, season, team_id, min(other) AS group_id, count(*) AS group_size
    FROM reachable GROUP BY ALL
)
SELECT league_id, season, team_id, group_id, group_size,
    CASE WHEN team_position IS NOT NULL THEN rank() OVER (
        PARTITION BY league_id, season, group_id ORDER BY team_position NULLS LAST)
    END AS group_position
FROM grouped LEFT JOIN league_table USING (league_id, season, team_id)
