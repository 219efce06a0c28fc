WITH on_offer AS (
    SELECT league_id, season, true AS offered FROM league_season_details
    WHERE league_type = 'League'
), schedule AS (
    SELECT league_id, league_season AS season, count(*) AS fixtures FROM fixture_schedule
    GROUP BY ALL
)
SELECT league_id, season, offered IS NOT NULL AS offered, start_date IS NOT NULL AS listed,
    coalesce(fixtures, 0) AS scheduled, coalesce(played, 0) AS played,
    coalesce(first_empty_round, 1) AS first_empty_round,
    CASE WHEN fixtures IS NULL THEN 'missing' WHEN fixtures = played THEN 'complete' ELSE 'open' END
        AS load_state
FROM on_offer
FULL JOIN seasons USING (league_id, season)
FULL JOIN schedule USING (league_id, season)
LEFT JOIN (FROM played_seasons WHERE is_history) USING (league_id, season)
