-- Both teams' streaks on one row per scheduled fixture of the history and of each pull.
SELECT fixture_id, pulled_at, is_history,
    h.no_draw_series AS no_draw_home, h.draw_series AS draw_home,
    a.no_draw_series AS no_draw_away, a.draw_series AS draw_away
FROM scheduled_streaks h JOIN scheduled_streaks a USING (fixture_id, pulled_at, is_history)
WHERE h.is_home AND NOT a.is_home
