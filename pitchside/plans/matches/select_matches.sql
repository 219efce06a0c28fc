WITH latest AS (
    SELECT DISTINCT league_season FROM clean_matches ORDER BY 1 DESC LIMIT 2
), frequent AS (
    SELECT team_name FROM team_match_rows WHERE team_name IS NOT NULL
    GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 3
), single_season AS (
    SELECT league_id FROM clean_matches GROUP BY ALL HAVING count(DISTINCT league_season) = 1
)
SELECT * FROM clean_matches
WHERE (teams_home_name IN (FROM frequent) OR teams_away_name IN (FROM frequent))
    AND (league_season IN (FROM latest) OR league_id IN (FROM single_season))
