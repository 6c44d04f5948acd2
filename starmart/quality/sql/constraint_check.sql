WITH ids AS (SELECT id, try_cast(regexp_extract(id, '^ *([+-]?\d+) *\z', 1) AS BIGINT) AS number FROM raw_matches),
widths (rule, width) AS (
    SELECT 'matches.venue', 300
    UNION ALL SELECT 'matches.' || unnest(['city', 'player_of_match', 'team1', 'team2']), 200
    UNION ALL SELECT 'matches.' || unnest(['toss_winner', 'winner', 'umpire1', 'umpire2']), 200
    UNION ALL SELECT 'matches.' || unnest(['match_type', 'method']), 100
    UNION ALL SELECT 'matches.' || unnest(['toss_decision', 'result']), 50
    UNION ALL SELECT 'matches.super_over', 10
    UNION ALL SELECT 'deliveries.' || unnest(['batting_team', 'bowling_team', 'batter', 'bowler', 'non_striker']), 100
    UNION ALL SELECT 'deliveries.' || unnest(['player_dismissed', 'fielder']), 100
    UNION ALL SELECT 'deliveries.' || unnest(['extras_type', 'dismissal_kind']), 50
),
match_text AS (SELECT COLUMNS(*)::VARCHAR FROM $silver_matches_clean),
ball_text AS (SELECT COLUMNS(*)::VARCHAR FROM $silver_deliveries_clean),
cells AS (
    SELECT 'matches.' || name AS rule, value FROM (UNPIVOT match_text ON COLUMNS(*))
    UNION ALL
    SELECT 'deliveries.' || name, value FROM (UNPIVOT ball_text ON COLUMNS(*))
),
report (rule, violations) AS (
    SELECT 'id_not_integer', count(*) FROM ids WHERE number IS NULL
    UNION ALL
    SELECT 'id_clash', count(number) FROM (SELECT number FROM ids GROUP BY number HAVING min(id) <> max(id))
    UNION ALL
    SELECT 'fullname_clash', count(*)
    FROM (SELECT 1 FROM $silver_players_top_up GROUP BY player_fullname HAVING count(*) > 1)
    UNION ALL
    SELECT rule, count(*) FILTER (length(value) > width) FROM widths LEFT JOIN cells USING (rule) GROUP BY rule
)
SELECT *, violations = 0 AS passed FROM report
