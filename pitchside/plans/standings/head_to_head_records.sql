WITH ordered AS (
    SELECT *,
        if(teams_home_id < teams_away_id, goals_home, goals_away) AS a,
        if(teams_home_id < teams_away_id, goals_away, goals_home) AS b
    FROM clean_matches
)
SELECT league_id,
    least(teams_home_id, teams_away_id) AS team_a,
    greatest(teams_home_id, teams_away_id) AS team_b,
    count(*) AS matches,
    count(*) FILTER (a > b) AS wins_a,
    count(*) FILTER (a = b) AS draws,
    count(*) FILTER (a < b) AS wins_b,
    sum(a)::BIGINT AS goals_a,
    sum(b)::BIGINT AS goals_b,
    max(fixture_date) AS last_match_date,
    max(fixture_date) FILTER (a = b) AS last_draw_date
FROM ordered
GROUP BY ALL
