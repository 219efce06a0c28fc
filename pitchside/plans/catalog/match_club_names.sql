WITH spelled AS (
    SELECT league_id, club_id, NULL AS team_id, club_name AS name FROM scraped_clubs
    UNION ALL
    SELECT league_id, NULL, team_id, team_name FROM team_directory
), words AS (
    SELECT *, unnest(regexp_extract_all(lower(strip_accents(name)), '[\pL\p{Nd}]+')) AS word
    FROM spelled
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, club_id, team_id, name) AS size
    FROM (
        SELECT DISTINCT league_id, club_id, team_id, name,
            unnest([word[i:i + 2] FOR i IN range(1, length(word) - 1)]) AS gram
        FROM words)
), compared AS (
    SELECT c.club_id, t.team_id, count(*) / (c.size + t.size - count(*)) AS similarity
    FROM grams c JOIN grams t USING (league_id, gram)
    WHERE c.club_id IS NOT NULL AND t.team_id IS NOT NULL
    GROUP BY c.club_id, c.size, t.team_id, t.name, t.size
), best AS (
    FROM compared WHERE similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY similarity DESC, team_id) = 1
)
SELECT club_id, league_id, team_id, similarity FROM scraped_clubs LEFT JOIN best USING (club_id)
