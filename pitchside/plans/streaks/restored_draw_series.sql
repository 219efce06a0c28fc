WITH spelled AS (
    SELECT fixture_id, is_home, coalesce(string_agg(if(match_result = 0, 'D', 'N'), '') OVER (
        PARTITION BY league_id, season, team_id ORDER BY fixture_date, fixture_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS so_far
    FROM team_match_rows
)
SELECT fixture_id,
    length(regexp_extract(h.so_far, 'N*$')) AS no_draw_home,
    length(regexp_extract(h.so_far, 'D*$')) AS draw_home,
    length(regexp_extract(a.so_far, 'N*$')) AS no_draw_away,
    length(regexp_extract(a.so_far, 'D*$')) AS draw_away
FROM spelled h JOIN spelled a USING (fixture_id)
WHERE h.is_home AND NOT a.is_home
