SELECT v.*
FROM match_results_view v JOIN league_round_status USING (league_id)
WHERE season = current_season AND round = current_round
