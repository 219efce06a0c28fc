SELECT s.league_id, s.season, s.team_id,
    count(*) AS rounds_listed,
    min(s.team_position) AS best_position,
    max(s.team_position) AS worst_position,
    arg_max(s.team_position, s.round) AS last_position,
    count(*) FILTER (s.team_position = 1) AS rounds_on_top,
    greatest(max(earlier.team_position - s.team_position), 0) AS biggest_climb,
    greatest(max(s.team_position - earlier.team_position), 0) AS biggest_drop
FROM standings_by_round s
LEFT JOIN standings_by_round earlier
    ON earlier.league_id = s.league_id AND earlier.season = s.season
    AND earlier.team_id = s.team_id AND earlier.round = s.round - 1
GROUP BY ALL
