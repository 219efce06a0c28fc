WITH shown AS (
    SELECT DISTINCT league_id, league_season AS season, pulled_at, fixture_id, fixture_date,
        goals_home || ':' || goals_away AS score,
        dense_rank() OVER (PARTITION BY league_id, league_season ORDER BY pulled_at) AS pull_no
    FROM weekly_pulls
), compared AS (
    SELECT league_id, season, pull.pulled_at, fixture_id,
        earlier.pulled_at IS NOT NULL AS was_there, later.pulled_at IS NOT NULL AS is_there,
        earlier.fixture_date AS old_date, later.fixture_date AS new_date,
        earlier.score AS old_score, later.score AS new_score
    FROM (SELECT * REPLACE (pull_no + 1 AS pull_no) FROM shown) earlier
    FULL JOIN shown later USING (league_id, season, pull_no, fixture_id)
    JOIN (SELECT DISTINCT league_id, season, pull_no, pulled_at FROM shown WHERE pull_no > 1) pull
        USING (league_id, season, pull_no)
)
SELECT league_id, season, pulled_at, fixture_id,
    CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'rescheduled' END
        AS change_kind,
    old_date AS old_value, new_date AS new_value
FROM compared
WHERE was_there <> is_there OR old_date IS DISTINCT FROM new_date
UNION ALL
SELECT league_id, season, pulled_at, fixture_id,
    CASE WHEN old_score IS NULL THEN 'scored'
         WHEN new_score IS NULL THEN 'blanked' ELSE 'amended' END,
    old_score, new_score
FROM compared
WHERE was_there AND is_there AND old_score IS DISTINCT FROM new_score
