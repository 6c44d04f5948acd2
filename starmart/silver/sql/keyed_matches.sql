-- The match fact of a relation `clean` against a relation `members` that lists all four dimensions.
WITH cells AS (
    SELECT id, city, unnest(['venue', 'team', 'team', 'team', 'team', 'player', 'umpire', 'umpire']) AS dimension,
           unnest([venue, team1, team2, toss_winner, winner, player_of_match, umpire1, umpire2]) AS member_name,
           unnest(range(8)) AS slot
    FROM clean
),
resolved AS (
    SELECT id, list(m.member_id ORDER BY slot) AS k, list(m.member_name ORDER BY slot) AS n, max(m.city) AS venue_city
    FROM cells AS c
    LEFT JOIN members AS m
        ON m.dimension = c.dimension AND m.member_name = c.member_name AND (c.dimension <> 'venue' OR m.city = c.city)
    GROUP BY id
)
SELECT id AS match_id, season, k[1] AS venue_id, k[2] AS team1_id, k[3] AS team2_id, k[4] AS toss_winner_id,
       toss_decision, k[5] AS winner_id, k[6] AS player_of_match_id, result, result_margin, target_runs, target_overs,
       super_over, method, match_date, match_type, k[7] AS umpire1_id, k[8] AS umpire2_id,
       n[1] AS venue_name, venue_city, n[2] AS team1, n[3] AS team2, n[4] AS toss_winner, n[5] AS winner,
       n[6] AS player_of_match, n[7] AS umpire1, n[8] AS umpire2
FROM clean JOIN resolved USING (id)
