-- Every table of the history and of each pull, each worked out from scratch.
-- Round 100 stands for the table over all of a season's matches.
WITH sides AS (
    SELECT pulled_at, is_history, league_id, season, round, 2 AS ground,
        teams_home_id AS team_id, teams_home_name AS name, goals_home AS scored,
        goals_away AS conceded
    FROM parsed_matches
    UNION ALL
    SELECT pulled_at, is_history, league_id, season, round, 3,
        teams_away_id, teams_away_name, goals_away, goals_home
    FROM parsed_matches
), cutoffs AS (
    SELECT pulled_at, league_id, season,
        unnest(list_append(range(1, first_empty_round), 100))::INTEGER AS cutoff
    FROM played_seasons
), totals AS (
    SELECT pulled_at, is_history, league_id, season, standings_type_id, cutoff, team_id, team_name,
        count(*) AS mp,
        count(*) FILTER (scored > conceded) AS w,
        count(*) FILTER (scored = conceded) AS d,
        count(*) FILTER (scored < conceded) AS l,
        sum(scored)::BIGINT AS gf,
        sum(conceded)::BIGINT AS ga
    FROM (
        SELECT *, unnest([1, ground]) AS standings_type_id,
            min(name) OVER (PARTITION BY pulled_at, league_id, season, team_id) AS team_name
        FROM sides)
    JOIN cutoffs USING (pulled_at, league_id, season)
    WHERE round <= cutoff
    GROUP BY ALL
), started AS (
    SELECT *, gf - ga AS gd, 3 * w + d AS pts, row_number() OVER start_order AS place,
        if(lag(3 * w + d) OVER start_order = 3 * w + d, lag(team_id) OVER start_order, NULL)
            AS rival
    FROM totals
    WINDOW start_order AS (
        PARTITION BY pulled_at, league_id, season, standings_type_id, cutoff
        ORDER BY 3 * w + d DESC, gf - ga DESC, team_name NULLS LAST, team_id)
), direct AS (
    SELECT s.pulled_at, s.league_id, s.season, standings_type_id, cutoff, team_id,
        if(team_id = teams_home_id, 1, -1) * sign(goals_home::BIGINT - goals_away) AS won
    FROM started s JOIN parsed_matches m
        ON m.pulled_at = s.pulled_at AND m.league_id = s.league_id AND m.season = s.season
        AND least(teams_home_id, teams_away_id) = least(team_id, rival)
        AND greatest(teams_home_id, teams_away_id) = greatest(team_id, rival)
    WHERE standings_type_id = 1 AND m.round <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY s.pulled_at, s.league_id, s.season, cutoff, team_id, teams_home_id
        ORDER BY fixture_date, fixture_id) = 1
), rising AS (
    SELECT * EXCLUDE (won), sum(won) > 0 AS rises FROM direct GROUP BY ALL
)
SELECT pulled_at, is_history, league_id, season, standings_type_id, cutoff AS round,
    team_id, team_name,
    row_number() OVER (
        PARTITION BY pulled_at, league_id, season, standings_type_id, cutoff
        ORDER BY place - if(rises, 1.5, 0)) AS team_position,
    mp, w, d, l, gf, ga, gd, pts
FROM started
LEFT JOIN rising USING (pulled_at, league_id, season, standings_type_id, cutoff, team_id)
