SELECT 'matches_2022_11_01_full.csv' AS backup_name, * REPLACE (
    nullif(league_name, '') AS league_name,
    nullif(league_country, '') AS league_country,
    nullif(teams_home_name, '') AS teams_home_name,
    nullif(teams_away_name, '') AS teams_away_name)
FROM clean_matches
