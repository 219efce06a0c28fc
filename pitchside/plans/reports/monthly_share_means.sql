WITH monthly AS (
    SELECT league_id, result, month,
        round_even(10000 * nullif(sum(hit), 0) / count(*), 0) AS hundredths
    FROM result_cases GROUP BY league_id, result, month
), means AS (
    SELECT league_id, result, count(*) AS months, round_even(avg(hundredths), 0) / 100 AS mean
    FROM monthly GROUP BY league_id, result
)
SELECT league_id, max(months) AS month_count,
    max(mean) FILTER (result = 'draw') AS draw_mean,
    max(mean) FILTER (result = 'home_win') AS home_win_mean,
    max(mean) FILTER (result = 'away_win') AS away_win_mean
FROM means
GROUP BY league_id
