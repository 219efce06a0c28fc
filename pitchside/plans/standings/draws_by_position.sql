SELECT league_id, team_position,
    max(d) FILTER (season = 2018) AS draws_2018,
    max(d) FILTER (season = 2019) AS draws_2019,
    max(d) FILTER (season = 2020) AS draws_2020,
    max(d) FILTER (season = 2021) AS draws_2021,
    max(d) FILTER (season = 2022) AS draws_2022
FROM league_table
WHERE season BETWEEN 2018 AND 2022
GROUP BY ALL
