WITH first_results AS (
    SELECT fixture_id AS result_of, pulled_at AS known_at, goals_home, goals_away,
        score_halftime_home, score_halftime_away, halftime_goals_total, fulltime_goals_total,
        match_result
    FROM parsed_matches
    QUALIFY pulled_at = min(pulled_at) OVER (PARTITION BY fixture_id)
), sides AS (
    SELECT *, unnest([teams_home_id, teams_away_id]) AS team_id,
        CASE WHEN match_result = 0 THEN 'D' WHEN match_result > 0 THEN 'N' ELSE '-' END AS letter
    FROM parsed_schedules
    JOIN last_pulls USING (league_id, league_season, pulled_at)
    LEFT JOIN first_results ON result_of = fixture_id AND known_at <= pulled_at
    WHERE NOT is_history
), spelled AS (
    SELECT *, coalesce(string_agg(letter, '') OVER (
        PARTITION BY league_id, season, team_id ORDER BY fixture_date, fixture_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS so_far
    FROM sides
)
SELECT fixture_id, league_id, season, league_round AS round,
    teams_home_id AS team_home_id, teams_away_id AS team_away_id,
    length(regexp_extract(h.so_far, 'N*$')) AS no_draw_home,
    length(regexp_extract(h.so_far, 'D*$')) AS draw_home,
    length(regexp_extract(a.so_far, 'N*$')) AS no_draw_away,
    length(regexp_extract(a.so_far, 'D*$')) AS draw_away,
    goals_home, goals_away, score_halftime_home, score_halftime_away,
    halftime_goals_total, fulltime_goals_total, match_result
FROM spelled h
JOIN (SELECT fixture_id, pulled_at, so_far FROM spelled WHERE team_id = teams_away_id) a
    USING (fixture_id, pulled_at)
WHERE team_id = teams_home_id AND match_result IS NOT NULL
UNION ALL
SELECT f.* FROM fact_results f
ANTI JOIN weekly_pulls p ON p.league_id = f.league_id AND p.league_season = f.season
